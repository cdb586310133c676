-- Migration wave per catalog table: longest chain of catalog upstreams; NULL on or below a cycle.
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
ce AS (SELECT up, manifest_id FROM e WHERE up IN (SELECT manifest_id FROM ct) AND up <> manifest_id),
cl(m, a, depth) AS (
  SELECT manifest_id, up, 1 FROM ce
  UNION
  SELECT cl.m, ce.up, cl.depth + 1 FROM cl JOIN ce ON ce.manifest_id = cl.a
  WHERE cl.depth <= (SELECT count(*) FROM ce)),
cyc AS (SELECT DISTINCT m AS id FROM cl WHERE m = a),
bad AS (SELECT id FROM cyc UNION SELECT DISTINCT m FROM cl WHERE a IN (SELECT id FROM cyc)),
p(id, len) AS (
  SELECT manifest_id, 0 FROM ct WHERE manifest_id NOT IN (SELECT manifest_id FROM ce)
  UNION
  SELECT ce.manifest_id, p.len + 1 FROM p JOIN ce ON ce.up = p.id
  WHERE p.len <= (SELECT count(*) FROM ce))
SELECT ct.manifest_id,
       CASE WHEN ct.manifest_id IN (SELECT id FROM bad) THEN NULL
            ELSE (SELECT CAST(max(len) AS BIGINT) FROM p WHERE p.id = ct.manifest_id) END AS wave
FROM ct
