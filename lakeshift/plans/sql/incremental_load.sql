-- Per data table: previous mark, number of changed rows and the advanced mark.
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
ch AS (
  SELECT s.manifest_id, count(*) AS n, max(s.last_updated_ts) AS mx
  FROM source_rows s JOIN tm USING (manifest_id)
  WHERE tm.mark IS NULL OR s.last_updated_ts > tm.mark GROUP BY s.manifest_id)
SELECT tm.manifest_id, tm.mark AS previous_watermark, CAST(coalesce(ch.n, 0) AS BIGINT) AS change_count,
       CASE WHEN tm.mark IS NULL THEN ch.mx WHEN ch.mx IS NULL THEN tm.mark ELSE greatest(tm.mark, ch.mx) END AS new_watermark
FROM tm LEFT JOIN ch USING (manifest_id)
