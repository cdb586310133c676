-- Business keys of a table's source rows absent from its target rows.
SELECT manifest_id, rec_key, CAST(count(*) AS BIGINT) AS source_versions
FROM source_rows s
WHERE NOT EXISTS (SELECT 1 FROM target_rows t WHERE t.manifest_id = s.manifest_id AND t.rec_key = s.rec_key)
GROUP BY manifest_id, rec_key
