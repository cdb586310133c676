-- Bulk load gates: manifest not empty, batches not empty, no failed metadata checks.
SELECT 'MANIFEST_NOT_EMPTY' AS "check", CAST((SELECT count(*) FROM (
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT catalog_name, schema_name, table_name,
       detail ->> '$.type' AS table_type, detail ->> '$.provider' AS format,
       detail ->> '$.location' AS location, detail ->> '$.owner' AS owner,
       detail ->> '$.comment' AS comment
FROM ct
)) AS BIGINT) AS value,
       CASE WHEN (SELECT count(*) FROM (
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT catalog_name, schema_name, table_name,
       detail ->> '$.type' AS table_type, detail ->> '$.provider' AS format,
       detail ->> '$.location' AS location, detail ->> '$.owner' AS owner,
       detail ->> '$.comment' AS comment
FROM ct
)) > 0 THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL
SELECT 'BATCHES_NOT_EMPTY', CAST((SELECT sum(table_count) FROM (
WITH RECURSIVE ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
t AS (
  SELECT manifest_id, upper(layer) AS layer, coalesce(estimated_size_gb, 1.0) AS size,
         row_number() OVER (PARTITION BY upper(layer)
                            ORDER BY coalesce(estimated_size_gb, 1.0), manifest_id) AS rn
  FROM ct WHERE upper(layer) IN ('BRONZE', 'SILVER', 'GOLD')),
r AS (
  SELECT layer, rn, manifest_id, size,
         CASE WHEN size > 500 THEN 2 ELSE 1 END AS batch, size AS used
  FROM t WHERE rn = 1
  UNION ALL
  SELECT t.layer, t.rn, t.manifest_id, t.size,
         CASE WHEN r.used + t.size > 500 THEN r.batch + 1 ELSE r.batch END,
         CASE WHEN r.used + t.size > 500 THEN t.size ELSE r.used + t.size END
  FROM r JOIN t ON t.layer = r.layer AND t.rn = r.rn + 1),
profile AS (
  SELECT layer, CAST(batch AS BIGINT) AS historical_batch, layer || '_' || CAST(batch AS VARCHAR) AS task_name,
         CAST(count(*) AS BIGINT) AS table_count, sum(size) AS batch_size_gb,
         string_agg(manifest_id, ',' ORDER BY manifest_id) AS manifest_ids
  FROM r GROUP BY layer, batch)
SELECT * FROM profile
)) AS BIGINT),
       CASE WHEN coalesce((SELECT sum(table_count) FROM (
WITH RECURSIVE ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
t AS (
  SELECT manifest_id, upper(layer) AS layer, coalesce(estimated_size_gb, 1.0) AS size,
         row_number() OVER (PARTITION BY upper(layer)
                            ORDER BY coalesce(estimated_size_gb, 1.0), manifest_id) AS rn
  FROM ct WHERE upper(layer) IN ('BRONZE', 'SILVER', 'GOLD')),
r AS (
  SELECT layer, rn, manifest_id, size,
         CASE WHEN size > 500 THEN 2 ELSE 1 END AS batch, size AS used
  FROM t WHERE rn = 1
  UNION ALL
  SELECT t.layer, t.rn, t.manifest_id, t.size,
         CASE WHEN r.used + t.size > 500 THEN r.batch + 1 ELSE r.batch END,
         CASE WHEN r.used + t.size > 500 THEN t.size ELSE r.used + t.size END
  FROM r JOIN t ON t.layer = r.layer AND t.rn = r.rn + 1),
profile AS (
  SELECT layer, CAST(batch AS BIGINT) AS historical_batch, layer || '_' || CAST(batch AS VARCHAR) AS task_name,
         CAST(count(*) AS BIGINT) AS table_count, sum(size) AS batch_size_gb,
         string_agg(manifest_id, ',' ORDER BY manifest_id) AS manifest_ids
  FROM r GROUP BY layer, batch)
SELECT * FROM profile
)), 0) > 0 THEN 'PASS' ELSE 'FAIL' END
UNION ALL
SELECT 'NO_FAILED_METADATA_CHECKS', CAST((SELECT sum(failed_checks) FROM (
WITH checks AS (
  SELECT validation_type, status FROM (
SELECT 'CATALOG_VALIDATION' AS validation_type, 'CATALOG_COUNT' AS object_name,
       CAST(s AS VARCHAR) AS source_value, CAST(t AS VARCHAR) AS target_value,
       CASE WHEN s = t THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN s = t THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM (SELECT (SELECT count(DISTINCT catalog_name) FROM source_catalog) AS s,
             (SELECT count(DISTINCT catalog_name) FROM target_catalog) AS t)
  )
  UNION ALL
  SELECT validation_type, status FROM (
WITH s AS (SELECT DISTINCT catalog_name, schema_name FROM source_catalog WHERE schema_name IS NOT NULL),
     t AS (SELECT DISTINCT catalog_name, schema_name FROM target_catalog WHERE schema_name IS NOT NULL),
     c AS (SELECT (SELECT count(*) FROM s) AS sv,
                  (SELECT count(*) FROM s SEMI JOIN t USING (catalog_name, schema_name)) AS tv)
SELECT 'SCHEMA_VALIDATION' AS validation_type, 'SCHEMA_COUNT' AS object_name,
       CAST(sv AS VARCHAR) AS source_value, CAST(tv AS VARCHAR) AS target_value,
       CASE WHEN sv = tv THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN sv = tv THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM c
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
  WHERE rn = 1)
SELECT 'TABLE_VALIDATION' AS validation_type, s.manifest_id AS object_name,
       'EXISTS' AS source_value,
       CASE WHEN f THEN 'EXISTS' ELSE 'MISSING' END AS target_value,
       CASE WHEN f THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Table Validation' AS remarks
FROM (SELECT s.*, EXISTS (SELECT 1 FROM tt WHERE tt.catalog_name = s.catalog_name
                          AND tt.schema_name = s.schema_name AND tt.table_name = s.table_name) AS f
      FROM ct s) s
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
sc AS (
  SELECT s.catalog_name, s.schema_name, s.table_name, s.manifest_id, c.value ->> '$.name' AS column_name,
         c.value ->> '$.type.name' AS type_name
  FROM ct s, json_each(s.detail, '$.columns') AS c),
tc AS (
  SELECT DISTINCT t.catalog_name, t.schema_name, t.table_name, c.value ->> '$.name' AS column_name
  FROM tt t, json_each(t.detail, '$.columns') AS c)
SELECT 'COLUMN_VALIDATION' AS validation_type, sc.manifest_id || '.' || sc.column_name AS object_name,
       sc.type_name AS source_value,
       CASE WHEN tc.column_name IS NOT NULL THEN 'FOUND' ELSE 'MISSING' END AS target_value,
       CASE WHEN tc.column_name IS NOT NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Column Validation' AS remarks
FROM sc LEFT JOIN tc USING (catalog_name, schema_name, table_name, column_name)
WHERE sc.column_name IS NOT NULL AND NOT starts_with(sc.column_name, '#')
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
s AS (
  SELECT catalog_name, schema_name, table_name, manifest_id,
         array_to_string(list_sort(CAST(json_extract_string(detail, '$.partition_columns[*]') AS VARCHAR[])), ',') AS sv
  FROM ct WHERE json_array_length(detail, '$.partition_columns') > 0),
t AS (
  SELECT catalog_name, schema_name, table_name,
         coalesce(array_to_string(list_sort(CAST(json_extract_string(detail, '$.partition_columns[*]') AS VARCHAR[])), ','), '') AS tv
  FROM tt)
SELECT 'PARTITION_VALIDATION' AS validation_type, s.manifest_id AS object_name,
       sv AS source_value, coalesce(tv, '') AS target_value,
       CASE WHEN sv = coalesce(tv, '') THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN sv = coalesce(tv, '') THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM s LEFT JOIN t USING (catalog_name, schema_name, table_name)
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
s AS (
  SELECT catalog_name, schema_name, table_name, manifest_id,
         CASE WHEN starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
              THEN 'dstfs://curated-zone' || substr(detail ->> '$.location', 21) END AS planned
  FROM ct WHERE detail ->> '$.location' IS NOT NULL),
j AS (
  SELECT s.manifest_id, s.planned, t.detail ->> '$.location' AS actual
  FROM s LEFT JOIN tt t USING (catalog_name, schema_name, table_name))
SELECT 'STORAGE_LOCATION_VALIDATION' AS validation_type, manifest_id AS object_name,
       planned AS source_value, actual AS target_value,
       CASE WHEN planned IS NOT DISTINCT FROM actual THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN planned IS NOT DISTINCT FROM actual THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM j
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
  )
)
SELECT validation_type, CAST(count(*) AS BIGINT) AS total_checks,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS passed_checks,
       CAST(count(*) FILTER (WHERE status <> 'SUCCESS') AS BIGINT) AS failed_checks,
       ((count(*) FILTER (WHERE status = 'SUCCESS') * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pass_percentage
FROM checks GROUP BY validation_type
)) AS BIGINT),
       CASE WHEN (SELECT sum(failed_checks) FROM (
WITH checks AS (
  SELECT validation_type, status FROM (
SELECT 'CATALOG_VALIDATION' AS validation_type, 'CATALOG_COUNT' AS object_name,
       CAST(s AS VARCHAR) AS source_value, CAST(t AS VARCHAR) AS target_value,
       CASE WHEN s = t THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN s = t THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM (SELECT (SELECT count(DISTINCT catalog_name) FROM source_catalog) AS s,
             (SELECT count(DISTINCT catalog_name) FROM target_catalog) AS t)
  )
  UNION ALL
  SELECT validation_type, status FROM (
WITH s AS (SELECT DISTINCT catalog_name, schema_name FROM source_catalog WHERE schema_name IS NOT NULL),
     t AS (SELECT DISTINCT catalog_name, schema_name FROM target_catalog WHERE schema_name IS NOT NULL),
     c AS (SELECT (SELECT count(*) FROM s) AS sv,
                  (SELECT count(*) FROM s SEMI JOIN t USING (catalog_name, schema_name)) AS tv)
SELECT 'SCHEMA_VALIDATION' AS validation_type, 'SCHEMA_COUNT' AS object_name,
       CAST(sv AS VARCHAR) AS source_value, CAST(tv AS VARCHAR) AS target_value,
       CASE WHEN sv = tv THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN sv = tv THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM c
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
  WHERE rn = 1)
SELECT 'TABLE_VALIDATION' AS validation_type, s.manifest_id AS object_name,
       'EXISTS' AS source_value,
       CASE WHEN f THEN 'EXISTS' ELSE 'MISSING' END AS target_value,
       CASE WHEN f THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Table Validation' AS remarks
FROM (SELECT s.*, EXISTS (SELECT 1 FROM tt WHERE tt.catalog_name = s.catalog_name
                          AND tt.schema_name = s.schema_name AND tt.table_name = s.table_name) AS f
      FROM ct s) s
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
sc AS (
  SELECT s.catalog_name, s.schema_name, s.table_name, s.manifest_id, c.value ->> '$.name' AS column_name,
         c.value ->> '$.type.name' AS type_name
  FROM ct s, json_each(s.detail, '$.columns') AS c),
tc AS (
  SELECT DISTINCT t.catalog_name, t.schema_name, t.table_name, c.value ->> '$.name' AS column_name
  FROM tt t, json_each(t.detail, '$.columns') AS c)
SELECT 'COLUMN_VALIDATION' AS validation_type, sc.manifest_id || '.' || sc.column_name AS object_name,
       sc.type_name AS source_value,
       CASE WHEN tc.column_name IS NOT NULL THEN 'FOUND' ELSE 'MISSING' END AS target_value,
       CASE WHEN tc.column_name IS NOT NULL THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       'Column Validation' AS remarks
FROM sc LEFT JOIN tc USING (catalog_name, schema_name, table_name, column_name)
WHERE sc.column_name IS NOT NULL AND NOT starts_with(sc.column_name, '#')
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
s AS (
  SELECT catalog_name, schema_name, table_name, manifest_id,
         array_to_string(list_sort(CAST(json_extract_string(detail, '$.partition_columns[*]') AS VARCHAR[])), ',') AS sv
  FROM ct WHERE json_array_length(detail, '$.partition_columns') > 0),
t AS (
  SELECT catalog_name, schema_name, table_name,
         coalesce(array_to_string(list_sort(CAST(json_extract_string(detail, '$.partition_columns[*]') AS VARCHAR[])), ','), '') AS tv
  FROM tt)
SELECT 'PARTITION_VALIDATION' AS validation_type, s.manifest_id AS object_name,
       sv AS source_value, coalesce(tv, '') AS target_value,
       CASE WHEN sv = coalesce(tv, '') THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN sv = coalesce(tv, '') THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM s LEFT JOIN t USING (catalog_name, schema_name, table_name)
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
s AS (
  SELECT catalog_name, schema_name, table_name, manifest_id,
         CASE WHEN starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
              THEN 'dstfs://curated-zone' || substr(detail ->> '$.location', 21) END AS planned
  FROM ct WHERE detail ->> '$.location' IS NOT NULL),
j AS (
  SELECT s.manifest_id, s.planned, t.detail ->> '$.location' AS actual
  FROM s LEFT JOIN tt t USING (catalog_name, schema_name, table_name))
SELECT 'STORAGE_LOCATION_VALIDATION' AS validation_type, manifest_id AS object_name,
       planned AS source_value, actual AS target_value,
       CASE WHEN planned IS NOT DISTINCT FROM actual THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN planned IS NOT DISTINCT FROM actual THEN 'Values Match' ELSE 'Values Mismatch' END AS remarks
FROM j
  )
  UNION ALL
  SELECT validation_type, status FROM (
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
  )
)
SELECT validation_type, CAST(count(*) AS BIGINT) AS total_checks,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS passed_checks,
       CAST(count(*) FILTER (WHERE status <> 'SUCCESS') AS BIGINT) AS failed_checks,
       ((count(*) FILTER (WHERE status = 'SUCCESS') * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pass_percentage
FROM checks GROUP BY validation_type
)) = 0 THEN 'PASS' ELSE 'FAIL' END
