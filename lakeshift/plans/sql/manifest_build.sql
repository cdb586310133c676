-- The migration manifest: one row per catalog table with paths, partitions, statuses and creation batch.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
n AS (SELECT *, row_number() OVER (ORDER BY catalog_name NULLS FIRST, schema_name NULLS FIRST,
                                            table_name NULLS FIRST) AS rn FROM ct)
SELECT manifest_id, catalog_name, schema_name, table_name, detail ->> '$.type' AS table_type,
       detail ->> '$.provider' AS format, detail ->> '$.location' AS source_path,
       CASE WHEN starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
            THEN 'dstfs://curated-zone' || substr(detail ->> '$.location', 21) END AS target_path,
       CASE WHEN json_array_length(detail, '$.partition_columns') > 0
            THEN array_to_string(CAST(json_extract_string(detail, '$.partition_columns[*]') AS VARCHAR[]), ',') END AS partition_columns,
       layer, estimated_size_gb, 'PENDING' AS uc_creation_status, 'PENDING' AS migration_status,
       'PENDING' AS datasync_status, 'PENDING' AS validation_status, 'PENDING' AS reconciliation_status,
       CAST(ceil(rn / 100.0) AS BIGINT) AS creation_batch
FROM n
