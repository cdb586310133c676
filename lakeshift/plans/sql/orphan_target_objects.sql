-- Target catalogs, schemas and tables absent from the source snapshot.
WITH o AS (
  SELECT DISTINCT 'CATALOG' AS object_type, catalog_name, NULL AS schema_name, NULL AS table_name FROM target_catalog
  UNION SELECT DISTINCT 'SCHEMA', catalog_name, schema_name, NULL FROM target_catalog WHERE schema_name IS NOT NULL
  UNION SELECT DISTINCT 'TABLE', catalog_name, schema_name, table_name FROM target_catalog WHERE table_name IS NOT NULL),
s AS (
  SELECT DISTINCT 'CATALOG' AS object_type, catalog_name, NULL AS schema_name, NULL AS table_name FROM source_catalog
  UNION SELECT DISTINCT 'SCHEMA', catalog_name, schema_name, NULL FROM source_catalog WHERE schema_name IS NOT NULL
  UNION SELECT DISTINCT 'TABLE', catalog_name, schema_name, table_name FROM source_catalog WHERE table_name IS NOT NULL)
SELECT DISTINCT object_type, concat_ws('.', catalog_name, schema_name, table_name) AS object_name
FROM o WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.object_type = o.object_type AND s.catalog_name IS NOT DISTINCT FROM o.catalog_name
    AND s.schema_name IS NOT DISTINCT FROM o.schema_name AND s.table_name IS NOT DISTINCT FROM o.table_name)
