-- Row-count and multiset checks of every data table rolled up into one verdict.
WITH dt AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, concat_ws('.', catalog_name, schema_name, table_name) AS manifest_id,
           row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                              ORDER BY captured_at DESC, snap_id DESC) AS rn
    FROM source_catalog
    WHERE table_name IS NOT NULL AND detail IS NOT NULL
      AND json_valid(detail) AND json_type(detail) = 'OBJECT')
  WHERE rn = 1 AND (detail ->> '$.type' IS NULL OR detail ->> '$.type' <> 'VIEW')),
d AS (SELECT DISTINCT manifest_id FROM ((SELECT * FROM source_rows EXCEPT ALL SELECT * FROM target_rows)
                                        UNION ALL (SELECT * FROM target_rows EXCEPT ALL SELECT * FROM source_rows))),
sc AS (SELECT manifest_id, count(*) AS n FROM source_rows GROUP BY 1),
tc AS (SELECT manifest_id, count(*) AS n FROM target_rows GROUP BY 1),
checks AS (
  SELECT coalesce(sc.n, 0) = coalesce(tc.n, 0) AS ok FROM dt LEFT JOIN sc USING (manifest_id) LEFT JOIN tc USING (manifest_id)
  UNION ALL
  SELECT d.manifest_id IS NULL FROM dt LEFT JOIN d USING (manifest_id)),
agg AS (SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS passed FROM checks)
SELECT CAST(total AS BIGINT) AS total_checks, CAST(passed AS BIGINT) AS passed_checks,
       CAST(total - passed AS BIGINT) AS failed_checks,
       CASE WHEN total > 0 THEN ((passed * 20000 + total) // (2 * total)) / 100.0 END AS pass_percentage,
       CASE WHEN total > 0 AND total = passed THEN 'PASS' ELSE 'FAIL' END AS status
FROM agg
