-- Manifest integrity counts as three check rows.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY catalog_name, schema_name, table_name) AS n,
         row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                            ORDER BY captured_at DESC, snap_id DESC) AS rn
  FROM source_catalog
  WHERE table_name IS NOT NULL AND detail IS NOT NULL
    AND json_valid(detail) AND json_type(detail) = 'OBJECT'),
c AS (
  SELECT count(*) FILTER (WHERE n > 1) AS d,
         count(*) FILTER (WHERE detail ->> '$.location' IS NULL
                          OR NOT starts_with(detail ->> '$.location', 'srcfs://landing-zone/')) AS t,
         count(*) FILTER (WHERE detail ->> '$.provider' IS NULL) AS f
  FROM r WHERE rn = 1),
u AS (SELECT 'DUPLICATES' AS o, d AS v FROM c UNION ALL SELECT 'TARGET_PATHS', t FROM c
      UNION ALL SELECT 'FORMATS', f FROM c)
SELECT 'MANIFEST_VALIDATION' AS validation_type, o AS object_name, '0' AS source_value,
       CAST(v AS VARCHAR) AS target_value,
       CASE WHEN v = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN v = 0 THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM u
