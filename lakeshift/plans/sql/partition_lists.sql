-- Partition columns of each partitioned source table as one ordered array.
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
       CAST(json_extract_string(detail, '$.partition_columns[*]') AS VARCHAR[]) AS partition_columns
FROM ct WHERE json_array_length(detail, '$.partition_columns') > 0
