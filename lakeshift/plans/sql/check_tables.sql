-- Per source table: EXISTS against EXISTS or MISSING on the target.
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
SELECT 'TABLE_VALIDATION' AS validation_type, s.manifest_id AS object_name,
       'EXISTS' AS source_value,
       CASE WHEN f THEN 'EXISTS' ELSE 'MISSING' END AS target_value,
       CASE WHEN f THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Table Validation' AS remarks
FROM (SELECT s.*, EXISTS (SELECT 1 FROM tt WHERE tt.catalog_name = s.catalog_name
                          AND tt.schema_name = s.schema_name AND tt.table_name = s.table_name) AS f
      FROM ct s) s
