-- Next-fit packing of catalog tables per layer (ascending size, cap 500 GB) and batch profiles.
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
