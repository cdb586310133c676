-- Catalog, schema and table counts on both sides.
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
ss AS (SELECT DISTINCT catalog_name, schema_name FROM source_catalog WHERE schema_name IS NOT NULL),
ts AS (SELECT DISTINCT catalog_name, schema_name FROM target_catalog WHERE schema_name IS NOT NULL),
u AS (
  SELECT 'CATALOG' AS object_type, (SELECT count(DISTINCT catalog_name) FROM source_catalog) AS source_count,
         (SELECT count(DISTINCT catalog_name) FROM target_catalog) AS target_count
  UNION ALL
  SELECT 'SCHEMA', (SELECT count(*) FROM ss), (SELECT count(*) FROM ss SEMI JOIN ts USING (catalog_name, schema_name))
  UNION ALL
  SELECT 'TABLE', (SELECT count(*) FROM ct), (SELECT count(*) FROM ct SEMI JOIN tt USING (catalog_name, schema_name, table_name)))
SELECT object_type, CAST(source_count AS BIGINT) AS source_count, CAST(target_count AS BIGINT) AS target_count,
       CASE WHEN source_count = target_count THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM u
