-- Events of one object numbered by time.
SELECT *, row_number() OVER (ORDER BY audit_time, start_time, run_id, process_name, status) AS position
FROM audit_log WHERE object_name = 'fin_prod.core.fct_ledger_entries'
