-- Manifest tables with paths, format, layer, greatest stored mark, numbered one batch per table.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT manifest_id, detail ->> '$.location' AS source_path,
       CASE WHEN starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
            THEN 'dstfs://curated-zone' || substr(detail ->> '$.location', 21) END AS target_path,
       detail ->> '$.provider' AS format, layer,
       (SELECT max(w.watermark) FROM watermarks w WHERE w.manifest_id = ct.manifest_id) AS watermark,
       row_number() OVER (ORDER BY manifest_id) AS cdc_batch
FROM ct
