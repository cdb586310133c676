-- Per catalog table: is it on the target with equal rows, and how many of its upstreams, at any depth, aren't?
WITH RECURSIVE ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
differs AS (SELECT DISTINCT manifest_id FROM ((SELECT * FROM source_rows EXCEPT ALL SELECT * FROM target_rows)
                                              UNION ALL (SELECT * FROM target_rows EXCEPT ALL SELECT * FROM source_rows))),
state AS (
  SELECT manifest_id,
         EXISTS (SELECT 1 FROM target_catalog t WHERE t.catalog_name = ct.catalog_name
                 AND t.schema_name = ct.schema_name AND t.table_name = ct.table_name)
         AND manifest_id NOT IN (SELECT manifest_id FROM differs) AS intact
  FROM ct),
e AS (
  SELECT DISTINCT concat_ws('.', u.value ->> '$.catalog_name', u.value ->> '$.schema_name',
                            u.value ->> '$.table_name') AS up, manifest_id
  FROM ct, json_each(detail, '$.upstreams') AS u WHERE json_type(u.value) = 'OBJECT'),
r(manifest_id, up) AS (
  SELECT manifest_id, up FROM e UNION SELECT r.manifest_id, e.up FROM r JOIN e ON e.manifest_id = r.up),
b AS (SELECT r.manifest_id, count(*) AS n FROM r JOIN state ON state.manifest_id = r.up
      WHERE r.up <> r.manifest_id AND NOT intact GROUP BY r.manifest_id)
SELECT manifest_id, intact, coalesce(n, 0) AS blockers, intact AND n IS NULL AS ready
FROM state LEFT JOIN b USING (manifest_id)
