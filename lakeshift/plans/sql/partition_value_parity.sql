SELECT manifest_id, partition_values,
       count(*) FILTER (WHERE side = 'S') AS source_count,
       count(*) FILTER (WHERE side = 'T') AS target_count,
       CASE WHEN count(*) FILTER (WHERE side = 'S') = count(*) FILTER (WHERE side = 'T')
            THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM (SELECT manifest_id, partition_values, 'S' AS side FROM source_part_rows
      UNION ALL
      SELECT manifest_id, partition_values, 'T' AS side FROM target_part_rows)
GROUP BY manifest_id, partition_values
