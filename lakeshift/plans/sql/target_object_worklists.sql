-- Catalogs, schemas, tables and grants still to create on the target, with one statement each.
WITH ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1),
cand AS (
  SELECT DISTINCT 'CATALOG' AS object_type, catalog_name AS object_name,
         'CREATE CATALOG IF NOT EXISTS `' || replace(catalog_name, '`', '``') || '`' AS statement,
         'catalog_creation' AS process_name
  FROM source_catalog
  UNION ALL
  SELECT DISTINCT 'SCHEMA', catalog_name || '.' || schema_name,
         'CREATE SCHEMA IF NOT EXISTS `' || replace(catalog_name, '`', '``') || '`.`'
           || replace(schema_name, '`', '``') || '`',
         'schema_creation'
  FROM source_catalog WHERE schema_name IS NOT NULL
  UNION ALL
  SELECT 'TABLE', manifest_id,
         'CREATE TABLE IF NOT EXISTS ' || concat_ws('.', '`' || replace(catalog_name, '`', '``') || '`',
                                                    '`' || replace(schema_name, '`', '``') || '`',
                                                    '`' || replace(table_name, '`', '``') || '`')
           || CASE WHEN lower(detail ->> '$.provider') IN ('csv', 'delta', 'json', 'orc', 'parquet')
                   THEN ' USING ' || lower(detail ->> '$.provider') ELSE '' END
           || ' LOCATION ''' || replace(replace('dstfs://curated-zone' || substr(detail ->> '$.location', 21), '\', '\\'), '''', '\''') || '''',
         'table_creation'
  FROM ct WHERE starts_with(detail ->> '$.location', 'srcfs://landing-zone/')
  UNION ALL
  SELECT DISTINCT 'GRANT',
         concat_ws('|', catalog_name, schema_name, table_name, g.value ->> '$.principal', g.value ->> '$.privilege'),
         'GRANT ' || upper(g.value ->> '$.privilege') || ' ON TABLE '
           || concat_ws('.', '`' || replace(catalog_name, '`', '``') || '`',
                        '`' || replace(schema_name, '`', '``') || '`',
                        '`' || replace(table_name, '`', '``') || '`')
           || ' TO `' || replace(g.value ->> '$.principal', '`', '``') || '`',
         'permission_creation'
  FROM ct, json_each(detail, '$.grants') AS g WHERE json_type(g.value) = 'OBJECT')
SELECT object_type, object_name, statement FROM cand
WHERE NOT EXISTS (SELECT 1 FROM checkpoint_log k
                  WHERE k.process_name = cand.process_name AND k.object_name = cand.object_name)
