-- Per copied table: number of data files on each side.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
cp AS (
  SELECT manifest_id, rtrim(detail ->> '$.location', '/') AS sroot,
         rtrim('dstfs://curated-zone' || substr(detail ->> '$.location', 21), '/') AS troot
  FROM ct WHERE detail ->> '$.type' = 'EXTERNAL'
    AND starts_with(detail ->> '$.location', 'srcfs://landing-zone/')),
roots AS (SELECT manifest_id, sroot AS root, 'SOURCE' AS side FROM cp
          UNION ALL SELECT manifest_id, troot, 'TARGET' FROM cp),
m AS (
  SELECT f.path, f.length, r.manifest_id, r.side, r.root,
         row_number() OVER (PARTITION BY f.path ORDER BY length(r.root) DESC) AS k
  FROM lake_files f JOIN roots r ON starts_with(f.path, r.root || '/')),
df AS (
  SELECT manifest_id, side, path, substr(path, length(root) + 2) AS rel, length AS bytes
  FROM m WHERE k = 1 AND NOT regexp_matches('/' || substr(path, length(root) + 2), '/[_.]')),
c AS (SELECT cp.manifest_id, count(*) FILTER (WHERE side = 'SOURCE') AS s, count(*) FILTER (WHERE side = 'TARGET') AS t
      FROM cp LEFT JOIN df USING (manifest_id) GROUP BY cp.manifest_id)
SELECT manifest_id, 'FILE_COUNT_VALIDATION' AS validation_type, CAST(s AS VARCHAR) AS source_value,
       CAST(t AS VARCHAR) AS target_value, CASE WHEN s = t THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'File Count Validation' AS remarks
FROM c
