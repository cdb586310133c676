-- Per table and column: NULLs, distinct values, and whether every value occurs equally often on both sides.
WITH u AS (SELECT *, 1 AS s, 0 AS t FROM source_rows UNION ALL SELECT *, 0, 1 FROM target_rows),
v AS (
  SELECT manifest_id, s, t, unnest([
    {'c': 'rec_key', 'v': CASE WHEN rec_key IS NOT NULL THEN CAST(to_json(rec_key) AS VARCHAR) END},
    {'c': 'last_updated_ts', 'v': CAST(epoch_us(last_updated_ts) AS VARCHAR)},
    {'c': 'amount', 'v': CAST(amount + 0.0 AS VARCHAR)},
    {'c': 'qty', 'v': CAST(qty AS VARCHAR)},
    {'c': 'status', 'v': status},
    {'c': 'note', 'v': note},
    {'c': 'tags', 'v': CASE WHEN tags IS NOT NULL THEN CAST(to_json(tags) AS VARCHAR) END},
    {'c': 'attrs', 'v': CASE WHEN attrs IS NOT NULL THEN CAST(to_json(attrs) AS VARCHAR) END},
    {'c': 'landed_at', 'v': CAST(epoch_us(landed_at) AS VARCHAR)}]) AS x
  FROM u),
n AS (SELECT manifest_id, x.c AS column_name, x.v AS value, sum(s) AS s, sum(t) AS t FROM v GROUP BY ALL)
SELECT manifest_id, column_name,
       CAST(coalesce(sum(s) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS source_nulls,
       CAST(coalesce(sum(t) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS target_nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND s > 0) AS source_distinct,
       count(*) FILTER (WHERE value IS NOT NULL AND t > 0) AS target_distinct,
       CASE WHEN bool_and(s = t) THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM n GROUP BY manifest_id, column_name
