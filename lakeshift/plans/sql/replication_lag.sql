-- Per data table: newest change on each side, the gap in seconds, and source rows newer than the target.
WITH dt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1 AND (detail ->> '$.type' IS NULL OR detail ->> '$.type' <> 'VIEW')),
s AS (SELECT manifest_id, max(last_updated_ts) AS source_max_ts FROM source_rows GROUP BY 1),
t AS (SELECT manifest_id, max(last_updated_ts) AS target_max_ts FROM target_rows GROUP BY 1),
b AS (
  SELECT r.manifest_id, count(*) AS n FROM source_rows r LEFT JOIN t USING (manifest_id)
  WHERE r.last_updated_ts IS NOT NULL AND (t.target_max_ts IS NULL OR r.last_updated_ts > t.target_max_ts)
  GROUP BY 1)
SELECT dt.manifest_id, s.source_max_ts, t.target_max_ts,
       (epoch_us(s.source_max_ts) - epoch_us(t.target_max_ts)) / 1000000.0 AS lag_seconds,
       CAST(coalesce(b.n, 0) AS BIGINT) AS rows_behind
FROM dt LEFT JOIN s USING (manifest_id) LEFT JOIN t USING (manifest_id) LEFT JOIN b USING (manifest_id)
