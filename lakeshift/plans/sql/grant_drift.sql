-- Target grants without an identical source grant, on tables present on both sides.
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
         g.value ->> '$.privilege' AS privilege
  FROM (SELECT * FROM tt SEMI JOIN ct USING (catalog_name, schema_name, table_name)) AS t,
       json_each(detail, '$.grants') AS g WHERE json_type(g.value) = 'OBJECT'),
extra AS (SELECT * FROM tg ANTI JOIN sg USING (catalog_name, schema_name, table_name, principal, privilege))
SELECT concat_ws('.', e.catalog_name, e.schema_name, e.table_name) AS object_name, e.principal, e.privilege,
       CASE WHEN EXISTS (SELECT 1 FROM sg WHERE sg.catalog_name = e.catalog_name AND sg.schema_name = e.schema_name
                         AND sg.table_name = e.table_name AND lower(sg.principal) = lower(e.principal)
                         AND sg.privilege = e.privilege) THEN 'CASE_CHANGED' ELSE 'EXTRA' END AS drift
FROM extra e
