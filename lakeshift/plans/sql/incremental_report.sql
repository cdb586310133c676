-- Watermark rows written, tables with marks and the latest write.
SELECT CAST(count(*) AS BIGINT) AS mark_rows, CAST(count(DISTINCT manifest_id) AS BIGINT) AS tables_with_marks,
       max(update_time) AS latest_update
FROM watermarks
