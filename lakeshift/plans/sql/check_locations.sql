-- Per located source table: planned target path against the target table's location.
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
s AS (
  SELECT catalog_name, schema_name, table_name, manifest_id,
         CASE WHEN starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
              THEN 'dstfs://curated-zone' || substr(detail ->> '$.location', 21) END AS planned
  FROM ct WHERE detail ->> '$.location' IS NOT NULL),
j AS (
  SELECT s.manifest_id, s.planned, t.detail ->> '$.location' AS actual
  FROM s LEFT JOIN tt t USING (catalog_name, schema_name, table_name))
SELECT 'STORAGE_LOCATION_VALIDATION' AS validation_type, manifest_id AS object_name,
       planned AS source_value, actual AS target_value,
       CASE WHEN planned IS NOT DISTINCT FROM actual THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN planned IS NOT DISTINCT FROM actual THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM j
