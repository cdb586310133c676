-- Exact repeated rows per side and table.
WITH g AS (
  SELECT 'SOURCE' AS side, manifest_id, count(*) AS n FROM source_rows
  GROUP BY manifest_id, rec_key, last_updated_ts, amount, qty, status, note, tags, attrs, landed_at
  HAVING count(*) > 1
  UNION ALL
  SELECT 'TARGET', manifest_id, count(*) FROM target_rows
  GROUP BY manifest_id, rec_key, last_updated_ts, amount, qty, status, note, tags, attrs, landed_at
  HAVING count(*) > 1)
SELECT side, manifest_id, CAST(count(*) AS BIGINT) AS duplicate_groups, CAST(sum(n - 1) AS BIGINT) AS surplus_rows
FROM g GROUP BY side, manifest_id
