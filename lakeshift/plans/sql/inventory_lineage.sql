-- Distinct upstream edges recorded on the source catalog tables.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT DISTINCT u.value ->> '$.catalog_name' AS source_catalog,
       u.value ->> '$.schema_name' AS source_schema,
       u.value ->> '$.table_name' AS source_table,
       catalog_name AS target_catalog, schema_name AS target_schema, table_name AS target_table,
       u.value ->> '$.lineage_type' AS lineage_type
FROM ct, json_each(detail, '$.upstreams') AS u
WHERE json_type(u.value) = 'OBJECT'
