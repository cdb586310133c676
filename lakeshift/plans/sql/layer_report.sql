-- Per layer, batches judged by their latest attempt.
WITH latest AS (
  SELECT * FROM (
    SELECT *, upper(layer) AS ulayer, row_number() OVER (
      PARTITION BY upper(layer), historical_batch
      ORDER BY start_time DESC,
               CASE execution_status WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 ELSE 0 END DESC) AS k
    FROM transfer_attempts) WHERE k = 1)
SELECT ulayer AS layer, CAST(count(*) AS BIGINT) AS executed_batches,
       CAST(coalesce(sum(len(list_filter(string_split(manifest_ids, ','), lambda x: x <> '')))
                     FILTER (WHERE execution_status = 'SUCCESS'), 0) AS BIGINT) AS migrated_tables,
       CAST(coalesce(sum(batch_size_gb) FILTER (WHERE execution_status = 'SUCCESS'), 0) AS DOUBLE) AS migrated_size_gb,
       CAST(count(*) FILTER (WHERE execution_status = 'FAILED') AS BIGINT) AS failed_batches
FROM latest GROUP BY ulayer
