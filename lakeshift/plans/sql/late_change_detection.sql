-- Rows that arrived after a table's mark was set but changed before the mark.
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
ms AS (
  SELECT w.manifest_id, m.mark, max(w.update_time) AS mark_set_at
  FROM watermarks w JOIN marks m ON w.manifest_id = m.manifest_id AND w.watermark = m.mark
  GROUP BY w.manifest_id, m.mark)
SELECT s.manifest_id, ms.mark, ms.mark_set_at, CAST(count(*) AS BIGINT) AS late_rows,
       min(s.last_updated_ts) AS earliest_late_change
FROM source_rows s JOIN ms USING (manifest_id) SEMI JOIN dt USING (manifest_id)
WHERE s.last_updated_ts <= ms.mark AND s.landed_at > ms.mark_set_at
GROUP BY s.manifest_id, ms.mark, ms.mark_set_at
