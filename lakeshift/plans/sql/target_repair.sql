WITH both_sides AS (
  SELECT *, 1 AS s, 0 AS t FROM source_rows UNION ALL BY NAME SELECT *, 0 AS s, 1 AS t FROM target_rows),
copies AS (
  SELECT manifest_id, sum(s) AS s, sum(t) AS t FROM both_sides
  GROUP BY manifest_id, rec_key, last_updated_ts, amount, qty, status, note, tags, attrs, landed_at)
SELECT manifest_id, CAST(sum(least(s, t)) AS BIGINT) AS rows_kept, CAST(sum(greatest(s - t, 0)) AS BIGINT) AS rows_added,
       CAST(sum(greatest(t - s, 0)) AS BIGINT) AS rows_removed
FROM copies GROUP BY manifest_id HAVING max(s) > 0
