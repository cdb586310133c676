-- Distinct table grants of the source catalog tables.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT DISTINCT 'TABLE' AS object_type, catalog_name, schema_name, table_name,
       g.value ->> '$.principal' AS principal, g.value ->> '$.privilege' AS privilege
FROM ct, json_each(detail, '$.grants') AS g
WHERE json_type(g.value) = 'OBJECT'
