-- Failed attempts classified by the first matching substring of the lower-cased message.
SELECT historical_batch AS batch_id, task_name, start_time, error_message,
       CASE WHEN contains(lower(error_message), 'access denied') THEN 'PERMISSION'
            WHEN contains(lower(error_message), 'network') THEN 'NETWORK'
            WHEN contains(lower(error_message), 'timeout') THEN 'TIMEOUT'
            WHEN contains(lower(error_message), 'not found') THEN 'SOURCE_PATH'
            ELSE 'UNKNOWN' END AS failure_class
FROM transfer_attempts WHERE execution_status = 'FAILED'
