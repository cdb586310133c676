-- Per distinct source grant: is the same (principal, privilege) present on the target table.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
tt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                 ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM target_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
sg AS (
  SELECT DISTINCT catalog_name, schema_name, table_name, g.value ->> '$.principal' AS principal,
         g.value ->> '$.privilege' AS privilege
  FROM ct, json_each(detail, '$.grants') AS g WHERE json_type(g.value) = 'OBJECT'),
tg AS (
  SELECT DISTINCT catalog_name, schema_name, table_name, g.value ->> '$.principal' AS principal,
         g.value ->> '$.privilege' AS privilege, true AS f
  FROM tt, json_each(detail, '$.grants') AS g WHERE json_type(g.value) = 'OBJECT')
SELECT 'PERMISSION_VALIDATION' AS validation_type,
       concat_ws('.', sg.catalog_name, sg.schema_name, sg.table_name) AS object_name,
       sg.privilege AS source_value,
       CASE WHEN f THEN sg.privilege ELSE 'MISSING' END AS target_value,
       CASE WHEN f THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Permission Validation' AS remarks
FROM sg LEFT JOIN tg USING (catalog_name, schema_name, table_name, principal, privilege)
