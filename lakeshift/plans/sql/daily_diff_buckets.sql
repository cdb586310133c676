-- (table, change day) buckets whose row multisets differ between the sides.
WITH s AS (SELECT *, CAST(last_updated_ts AS DATE) AS change_date FROM source_rows),
t AS (SELECT *, CAST(last_updated_ts AS DATE) AS change_date FROM target_rows),
d AS (SELECT DISTINCT manifest_id, change_date FROM ((SELECT * FROM s EXCEPT ALL SELECT * FROM t)
                                                     UNION ALL (SELECT * FROM t EXCEPT ALL SELECT * FROM s))),
sc AS (SELECT manifest_id, change_date, count(*) AS n FROM s GROUP BY ALL),
tc AS (SELECT manifest_id, change_date, count(*) AS n FROM t GROUP BY ALL)
SELECT d.manifest_id, d.change_date, CAST(coalesce(sc.n, 0) AS BIGINT) AS source_count,
       CAST(coalesce(tc.n, 0) AS BIGINT) AS target_count
FROM d LEFT JOIN sc ON sc.manifest_id = d.manifest_id AND sc.change_date IS NOT DISTINCT FROM d.change_date
LEFT JOIN tc ON tc.manifest_id = d.manifest_id AND tc.change_date IS NOT DISTINCT FROM d.change_date
