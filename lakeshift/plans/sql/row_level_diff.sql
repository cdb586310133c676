-- Distinct rows whose number of copies differs between source and target.
WITH u AS (SELECT *, 1 AS s, 0 AS t FROM source_rows UNION ALL SELECT *, 0, 1 FROM target_rows)
SELECT manifest_id, rec_key, last_updated_ts, amount, qty, status, note, tags, attrs, landed_at,
       CAST(sum(s) AS BIGINT) AS source_copies, CAST(sum(t) AS BIGINT) AS target_copies
FROM u GROUP BY manifest_id, rec_key, last_updated_ts, amount, qty, status, note, tags, attrs, landed_at
HAVING sum(s) <> sum(t)
