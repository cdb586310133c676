-- Source schemas against how many of them occur on the target.
WITH s AS (SELECT DISTINCT catalog_name, schema_name FROM source_catalog WHERE schema_name IS NOT NULL),
     t AS (SELECT DISTINCT catalog_name, schema_name FROM target_catalog WHERE schema_name IS NOT NULL),
     c AS (SELECT (SELECT count(*) FROM s) AS sv,
                  (SELECT count(*) FROM s SEMI JOIN t USING (catalog_name, schema_name)) AS tv)
SELECT 'SCHEMA_VALIDATION' AS validation_type, 'SCHEMA_COUNT' AS object_name,
       CAST(sv AS VARCHAR) AS source_value, CAST(tv AS VARCHAR) AS target_value,
       CASE WHEN sv = tv THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN sv = tv THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM c
