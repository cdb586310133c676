-- Events of the data validation phase.
SELECT * FROM audit_log WHERE migration_phase = 'DATA_VALIDATION'
