-- Per data table: rows changed in (2026-01-01, 2026-01-15] on both sides, equal as multisets.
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
s AS (SELECT * FROM source_rows WHERE last_updated_ts > TIMESTAMPTZ '2026-01-01 00:00:00+00'
                                  AND last_updated_ts <= TIMESTAMPTZ '2026-01-15 00:00:00+00'),
t AS (SELECT * FROM target_rows WHERE last_updated_ts > TIMESTAMPTZ '2026-01-01 00:00:00+00'
                                  AND last_updated_ts <= TIMESTAMPTZ '2026-01-15 00:00:00+00'),
d AS (SELECT DISTINCT manifest_id FROM ((SELECT * FROM s EXCEPT ALL SELECT * FROM t)
                                        UNION ALL (SELECT * FROM t EXCEPT ALL SELECT * FROM s))),
sc AS (SELECT manifest_id, count(*) AS n FROM s GROUP BY 1),
tc AS (SELECT manifest_id, count(*) AS n FROM t GROUP BY 1)
SELECT dt.manifest_id, CAST(coalesce(sc.n, 0) AS BIGINT) AS source_count,
       CAST(coalesce(tc.n, 0) AS BIGINT) AS target_count,
       CASE WHEN d.manifest_id IS NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM dt LEFT JOIN sc USING (manifest_id) LEFT JOIN tc USING (manifest_id) LEFT JOIN d USING (manifest_id)
