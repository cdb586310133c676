-- Distinct (catalog, schema) pairs of the source snapshot.
SELECT DISTINCT catalog_name, schema_name FROM source_catalog WHERE schema_name IS NOT NULL
