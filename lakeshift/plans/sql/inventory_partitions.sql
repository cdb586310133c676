-- Partition columns of each source table with their 1-based order.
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
       p.value ->> '$' AS partition_column,
       CAST(p.key AS BIGINT) + 1 AS partition_order
FROM ct, json_each(detail, '$.partition_columns') AS p
