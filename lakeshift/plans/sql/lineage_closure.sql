-- Transitive upstreams of every catalog table with the fewest edges.
WITH RECURSIVE ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
e AS (
  SELECT DISTINCT concat_ws('.', u.value ->> '$.catalog_name', u.value ->> '$.schema_name',
                            u.value ->> '$.table_name') AS up, manifest_id
  FROM ct, json_each(detail, '$.upstreams') AS u WHERE json_type(u.value) = 'OBJECT'),
r(manifest_id, ancestor_id, depth) AS (
  SELECT manifest_id, up, 1 FROM e
  UNION
  SELECT r.manifest_id, e.up, r.depth + 1 FROM r JOIN e ON e.manifest_id = r.ancestor_id
  WHERE r.depth <= (SELECT count(*) FROM e))
SELECT manifest_id, ancestor_id, CAST(min(depth) AS BIGINT) AS depth FROM r GROUP BY manifest_id, ancestor_id
