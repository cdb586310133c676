-- Per data table: on the target, equal counts and rows, latest mark, latest transfer outcome.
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
d AS (SELECT DISTINCT manifest_id FROM ((SELECT * FROM source_rows EXCEPT ALL SELECT * FROM target_rows)
                                        UNION ALL (SELECT * FROM target_rows EXCEPT ALL SELECT * FROM source_rows))),
sc AS (SELECT manifest_id, count(*) AS n FROM source_rows GROUP BY 1),
tc AS (SELECT manifest_id, count(*) AS n FROM target_rows GROUP BY 1),
tt AS (SELECT DISTINCT catalog_name, schema_name, table_name, true AS f FROM target_catalog WHERE table_name IS NOT NULL),
att AS (
  SELECT m AS manifest_id, execution_status, start_time,
         CASE execution_status WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 ELSE 0 END AS r
  FROM (SELECT *, unnest(string_split(manifest_ids, ',')) AS m FROM transfer_attempts) WHERE m <> ''),
lt AS (SELECT manifest_id, arg_max(execution_status, (start_time, r)) AS st FROM att GROUP BY 1)
SELECT dt.manifest_id, coalesce(tt.f, false) AS in_target,
       coalesce(sc.n, 0) = coalesce(tc.n, 0) AS row_count_match,
       d.manifest_id IS NULL AS content_match,
       marks.mark AS latest_watermark, lt.st AS last_transfer_status,
       coalesce(tt.f, false) AND d.manifest_id IS NULL AND coalesce(lt.st = 'SUCCESS', false) AS ready
FROM dt LEFT JOIN tt USING (catalog_name, schema_name, table_name) LEFT JOIN sc USING (manifest_id)
LEFT JOIN tc USING (manifest_id) LEFT JOIN d USING (manifest_id) LEFT JOIN marks USING (manifest_id)
LEFT JOIN lt USING (manifest_id)
