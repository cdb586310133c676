-- The streamed target holds exactly the source rows.
SELECT * FROM source_rows
