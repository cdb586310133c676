-- Per partitioned source table: sorted partition column lists on both sides are equal.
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
