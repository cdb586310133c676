-- Per source column: its type name against FOUND or MISSING on the same target table.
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
         c.value ->> '$.type.name' AS type_name
  FROM ct s, json_each(s.detail, '$.columns') AS c),
tc AS (
  SELECT DISTINCT t.catalog_name, t.schema_name, t.table_name, c.value ->> '$.name' AS column_name
  FROM tt t, json_each(t.detail, '$.columns') AS c)
SELECT 'COLUMN_VALIDATION' AS validation_type, sc.manifest_id || '.' || sc.column_name AS object_name,
       sc.type_name AS source_value,
       CASE WHEN tc.column_name IS NOT NULL THEN 'FOUND' ELSE 'MISSING' END AS target_value,
       CASE WHEN tc.column_name IS NOT NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Column Validation' AS remarks
FROM sc LEFT JOIN tc USING (catalog_name, schema_name, table_name, column_name)
WHERE sc.column_name IS NOT NULL AND NOT starts_with(sc.column_name, '#')
