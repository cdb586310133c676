-- Planned target path per located table: the source prefix swapped on a path boundary.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT catalog_name, schema_name, table_name, detail ->> '$.location' AS source_path,
       CASE WHEN starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
            THEN 'dstfs://curated-zone' || substr(detail ->> '$.location', 21) END AS target_path
FROM ct WHERE detail ->> '$.location' IS NOT NULL
