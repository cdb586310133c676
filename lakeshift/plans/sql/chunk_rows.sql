-- Chunks of 500 consecutive payload rows in (manifest_id, rec_key) order.
WITH n AS (
  SELECT manifest_id, rec_key, row_number() OVER (ORDER BY manifest_id, rec_key) AS rn,
         count(*) OVER () AS total
  FROM source_rows)
SELECT CAST((rn - 1) // 500 + 1 AS BIGINT) AS chunk_id, CAST(least(500, total - rn + 1) AS BIGINT) AS row_count,
       manifest_id AS first_manifest_id, rec_key AS first_rec_key
FROM n WHERE (rn - 1) % 500 = 0
