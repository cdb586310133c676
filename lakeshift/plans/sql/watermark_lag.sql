-- Per data table: mark, newest source change, lag in seconds and rows still pending.
WITH dt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1 AND (detail ->> '$.type' IS NULL OR detail ->> '$.type' <> 'VIEW')),
marks AS (SELECT manifest_id, max(watermark) AS mark FROM watermarks GROUP BY manifest_id),
tm AS (SELECT dt.manifest_id, marks.mark FROM dt LEFT JOIN marks USING (manifest_id)),
agg AS (
  SELECT s.manifest_id, max(s.last_updated_ts) AS source_max_ts,
         count(*) FILTER (WHERE tm.mark IS NULL OR s.last_updated_ts > tm.mark) AS pending_rows
  FROM source_rows s JOIN tm USING (manifest_id) GROUP BY s.manifest_id)
SELECT tm.manifest_id, tm.mark, agg.source_max_ts,
       (epoch_us(agg.source_max_ts) - epoch_us(tm.mark)) / 1000000.0 AS lag_seconds,
       CAST(coalesce(agg.pending_rows, 0) AS BIGINT) AS pending_rows
FROM tm LEFT JOIN agg USING (manifest_id)
