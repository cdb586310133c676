-- Source columns of tables present on both sides whose exact-name target column is missing,
-- of another type, or at another position.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
tt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                 ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM target_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
sc AS (
  SELECT s.catalog_name, s.schema_name, s.table_name, s.manifest_id, c.value ->> '$.name' AS column_name,
         c.value -> '$.type' AS t, CAST(c.key AS BIGINT) + 1 AS pos
  FROM ct s SEMI JOIN tt USING (catalog_name, schema_name, table_name), json_each(s.detail, '$.columns') AS c),
tc AS (
  SELECT t.catalog_name, t.schema_name, t.table_name, c.value ->> '$.name' AS column_name,
         c.value -> '$.type' AS t, CAST(c.key AS BIGINT) + 1 AS pos
  FROM tt t, json_each(t.detail, '$.columns') AS c),
sr AS (SELECT *, CASE json_extract_string(t, '$.name')
         WHEN 'decimal' THEN 'decimal(' || json_extract_string(t, '$.precision') || ',' || json_extract_string(t, '$.scale') || ')'
         WHEN 'array' THEN 'array<' || json_extract_string(t, '$.element_type.name') || '>'
         WHEN 'map' THEN 'map<' || json_extract_string(t, '$.key_type.name') || ',' || json_extract_string(t, '$.value_type.name') || '>'
         ELSE json_extract_string(t, '$.name') END AS ty FROM sc WHERE column_name IS NOT NULL AND NOT starts_with(column_name, '#')),
tr AS (SELECT catalog_name, schema_name, table_name, column_name, arg_min(CASE json_extract_string(t, '$.name')
         WHEN 'decimal' THEN 'decimal(' || json_extract_string(t, '$.precision') || ',' || json_extract_string(t, '$.scale') || ')'
         WHEN 'array' THEN 'array<' || json_extract_string(t, '$.element_type.name') || '>'
         WHEN 'map' THEN 'map<' || json_extract_string(t, '$.key_type.name') || ',' || json_extract_string(t, '$.value_type.name') || '>'
         ELSE json_extract_string(t, '$.name') END, pos) AS ty, min(pos) AS pos
       FROM tc WHERE column_name IS NOT NULL AND NOT starts_with(column_name, '#')
       GROUP BY ALL),
j AS (
  SELECT sr.manifest_id || '.' || sr.column_name AS object_name, sr.ty AS source_type, tr.ty AS target_type,
         sr.pos AS source_position, tr.pos AS target_position
  FROM sr LEFT JOIN tr USING (catalog_name, schema_name, table_name, column_name))
SELECT *, CASE WHEN target_type IS NULL THEN 'MISSING' WHEN target_type <> source_type THEN 'TYPE'
               WHEN target_position <> source_position THEN 'POSITION' END AS drift
FROM j WHERE target_type IS NULL OR target_type <> source_type OR target_position <> source_position
