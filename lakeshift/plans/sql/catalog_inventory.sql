-- Six inventory counts of the source snapshot.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1)
SELECT 'catalog_count' AS metric, CAST((SELECT count(DISTINCT catalog_name) FROM source_catalog) AS BIGINT) AS value
UNION ALL SELECT 'schema_count', (SELECT count(*) FROM (SELECT DISTINCT catalog_name, schema_name FROM source_catalog WHERE schema_name IS NOT NULL))
UNION ALL SELECT 'table_count', (SELECT count(*) FROM ct)
UNION ALL SELECT 'column_count', (SELECT count(*) FROM ct, json_each(detail, '$.columns') c
                                  WHERE c.value ->> '$.name' IS NOT NULL AND NOT starts_with(c.value ->> '$.name', '#'))
UNION ALL SELECT 'permission_count', (SELECT count(*) FROM (SELECT DISTINCT catalog_name, schema_name, table_name,
                                        g.value ->> '$.principal', g.value ->> '$.privilege'
                                      FROM ct, json_each(detail, '$.grants') g WHERE json_type(g.value) = 'OBJECT'))
UNION ALL SELECT 'partition_count', (SELECT count(*) FROM ct, json_each(detail, '$.partition_columns'))
