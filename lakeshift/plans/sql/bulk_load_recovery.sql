-- Failed batches below the retry limit, never successful and not checkpointed.
WITH a AS (
  SELECT *, upper(layer) AS ulayer,
         task_name IN (SELECT object_name FROM checkpoint_log WHERE process_name = 'historical_batch') AS done
  FROM transfer_attempts),
b AS (
  SELECT ulayer, historical_batch,
         count(*) FILTER (WHERE execution_status = 'FAILED') AS failures,
         max(retry_count) FILTER (WHERE execution_status = 'FAILED') AS retry_count,
         count(*) FILTER (WHERE execution_status = 'SUCCESS') AS successes,
         count(*) FILTER (WHERE done) AS checkpointed,
         arg_max(task_name, start_time) FILTER (WHERE execution_status = 'FAILED') AS task_name
  FROM a GROUP BY ulayer, historical_batch)
SELECT ulayer AS layer, historical_batch AS batch_id, task_name, retry_count
FROM b WHERE failures > 0 AND retry_count < 3 AND successes = 0 AND checkpointed = 0
