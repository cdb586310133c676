-- Batches whose latest attempt succeeded and that are not yet checkpointed.
WITH latest AS (
  SELECT * FROM (
    SELECT *, upper(layer) AS ulayer, row_number() OVER (
      PARTITION BY upper(layer), historical_batch
      ORDER BY start_time DESC,
               CASE execution_status WHEN 'SUCCESS' THEN 2 WHEN 'FAILED' THEN 1 ELSE 0 END DESC) AS k
    FROM transfer_attempts) WHERE k = 1)
SELECT ulayer AS layer, historical_batch AS batch_id, task_name, 'COMPLETED' AS status
FROM latest
WHERE execution_status = 'SUCCESS'
  AND task_name NOT IN (SELECT object_name FROM checkpoint_log WHERE process_name = 'historical_batch')
