-- Tables checkpointed as created that the target catalog does not list.
SELECT object_name, CAST(count(*) AS BIGINT) AS checkpoints, max(checkpoint_time) AS last_checkpoint
FROM checkpoint_log
WHERE process_name = 'table_creation'
  AND object_name NOT IN (SELECT concat_ws('.', catalog_name, schema_name, table_name)
                          FROM target_catalog WHERE table_name IS NOT NULL)
GROUP BY object_name
