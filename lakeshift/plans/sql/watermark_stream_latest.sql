-- Current mark, rows seen and latest write per table.
SELECT manifest_id, max(watermark) AS watermark, CAST(count(*) AS BIGINT) AS marks, max(update_time) AS last_update
FROM watermarks GROUP BY manifest_id
