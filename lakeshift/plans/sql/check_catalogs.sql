-- Number of distinct catalogs on each side.
SELECT 'CATALOG_VALIDATION' AS validation_type, 'CATALOG_COUNT' AS object_name,
       CAST(s AS VARCHAR) AS source_value, CAST(t AS VARCHAR) AS target_value,
       CASE WHEN s = t THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN s = t THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM (SELECT (SELECT count(DISTINCT catalog_name) FROM source_catalog) AS s,
             (SELECT count(DISTINCT catalog_name) FROM target_catalog) AS t)
