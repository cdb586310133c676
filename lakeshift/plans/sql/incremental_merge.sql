WITH ct AS (
  SELECT concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
         json_extract_string(detail, '$.type') AS table_type,
         row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                            ORDER BY captured_at DESC, snap_id DESC) AS rn
  FROM source_catalog
  WHERE table_name IS NOT NULL AND detail IS NOT NULL AND json_valid(detail) AND json_type(detail) = 'OBJECT'),
marks AS (
  SELECT ct.manifest_id, max(watermark) AS mark FROM ct LEFT JOIN watermarks USING (manifest_id)
  WHERE rn = 1 AND table_type IS DISTINCT FROM 'VIEW' GROUP BY ct.manifest_id),
pool AS (
  SELECT s.*, 1 AS is_change FROM source_rows s JOIN marks USING (manifest_id)
  WHERE mark IS NULL OR last_updated_ts > mark
  UNION ALL BY NAME
  SELECT t.*, 0 AS is_change FROM target_rows t JOIN marks USING (manifest_id))
SELECT * EXCLUDE (is_change, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY manifest_id, rec_key ORDER BY
    last_updated_ts DESC NULLS LAST, landed_at DESC NULLS LAST, is_change DESC, amount DESC NULLS LAST,
    qty DESC NULLS LAST, status DESC NULLS LAST, note DESC NULLS LAST, tags DESC NULLS LAST,
    attrs DESC NULLS LAST) AS rn FROM pool)
WHERE rn = 1
