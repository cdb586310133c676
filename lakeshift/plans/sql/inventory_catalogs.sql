-- Distinct catalogs of the source snapshot.
SELECT DISTINCT catalog_name FROM source_catalog
