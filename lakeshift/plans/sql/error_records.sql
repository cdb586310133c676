-- Distinct per-object errors of the audit log.
SELECT DISTINCT run_id, migration_phase, process_name, object_name, error_message, audit_time
FROM audit_log WHERE error_message IS NOT NULL
