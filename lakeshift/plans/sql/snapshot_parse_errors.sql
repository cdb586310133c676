-- Table rows of the source snapshot whose detail is not a readable JSON object.
SELECT snap_id, catalog_name, schema_name, table_name,
       CASE WHEN detail IS NULL THEN 'detail is NULL'
            WHEN trim(detail) = '' THEN 'detail is empty'
            ELSE 'detail is not a readable JSON object (length ' || CAST(length(detail) AS VARCHAR) || ')' END AS error
FROM source_catalog
WHERE table_name IS NOT NULL
  AND (detail IS NULL OR NOT json_valid(detail) OR json_type(detail) <> 'OBJECT')
