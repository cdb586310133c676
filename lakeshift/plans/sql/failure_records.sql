-- Every failed transfer attempt with its members, size, error and retry count.
SELECT upper(layer) AS layer, historical_batch AS batch_id, task_name, manifest_ids,
       CAST(len(list_filter(string_split(manifest_ids, ','), lambda x: x <> '')) AS BIGINT) AS table_count,
       batch_size_gb, error_message, retry_count, start_time AS failure_time
FROM transfer_attempts WHERE execution_status = 'FAILED'
