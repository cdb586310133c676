-- Per catalog table: does a target table with the same three names exist.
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
  WHERE rn = 1)
SELECT s.manifest_id, 'TABLE' AS object_type, s.manifest_id AS object_name,
       CASE WHEN EXISTS (SELECT 1 FROM tt WHERE tt.catalog_name = s.catalog_name
                         AND tt.schema_name = s.schema_name AND tt.table_name = s.table_name)
            THEN 'SUCCESS' ELSE 'FAILED' END AS validation_status
FROM ct s
