-- Events whose status is exactly FAILED.
SELECT * FROM audit_log WHERE status = 'FAILED'
