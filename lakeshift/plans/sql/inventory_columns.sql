-- Named columns of each source table with rendered type, nullability, position and comment.
-- (This SQL renders one level of nesting inside array and map types.)
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
cols AS (
  SELECT catalog_name, schema_name, table_name, c.value ->> '$.name' AS column_name,
         c.value -> '$.type' AS t, CAST(c.value ->> '$.nullable' AS BOOLEAN) AS nullable,
         CAST(c.key AS BIGINT) + 1 AS ordinal_position, c.value ->> '$.comment' AS comment
  FROM ct, json_each(detail, '$.columns') AS c)
SELECT catalog_name, schema_name, table_name, column_name,
       CASE json_extract_string(t, '$.name')
         WHEN 'decimal' THEN 'decimal(' || json_extract_string(t, '$.precision') || ',' || json_extract_string(t, '$.scale') || ')'
         WHEN 'array' THEN 'array<' || json_extract_string(t, '$.element_type.name') || '>'
         WHEN 'map' THEN 'map<' || json_extract_string(t, '$.key_type.name') || ',' || json_extract_string(t, '$.value_type.name') || '>'
         ELSE json_extract_string(t, '$.name') END AS data_type,
       nullable, ordinal_position, comment
FROM cols WHERE column_name IS NOT NULL AND NOT starts_with(column_name, '#')
