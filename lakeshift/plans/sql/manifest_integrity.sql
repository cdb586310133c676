-- Duplicate table keys, and missing target paths and formats of each key's latest capture.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY catalog_name, schema_name, table_name) AS n,
         row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                            ORDER BY captured_at DESC, snap_id DESC) AS rn
  FROM source_catalog
  WHERE table_name IS NOT NULL AND detail IS NOT NULL
    AND json_valid(detail) AND json_type(detail) = 'OBJECT')
SELECT CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE detail ->> '$.location' IS NULL
                             OR NOT starts_with(detail ->> '$.location', 'srcfs://landing-zone/')) AS BIGINT) AS missing_targets,
       CAST(count(*) FILTER (WHERE detail ->> '$.provider' IS NULL) AS BIGINT) AS missing_formats
FROM r WHERE rn = 1
