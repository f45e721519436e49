-- uses: dated_tables
SELECT CASE grouping(workspace, "database") WHEN 0 THEN 'database' WHEN 1 THEN 'workspace'
            ELSE 'fleet' END AS level,
       coalesce(workspace, 'ALL') AS workspace, coalesce("database", 'ALL') AS "database",
       count(*) FILTER (used >= '2024-12-02') AS fresh_tables,
       count(*) FILTER (used >= '2024-01-02' AND used < '2024-12-02') AS aging_tables,
       count(*) FILTER (used < '2024-01-02') AS old_tables,
       count(*) FILTER (used IS NULL) AS unknown_tables,
       CAST(coalesce(sum(size_bytes) FILTER (used < '2024-01-02'), 0) AS BIGINT) AS old_bytes
FROM (SELECT *, last_commit_at AT TIME ZONE 'UTC' AS used FROM dated_tables) AS t
WHERE "catalog" = 'hive_metastore' AND provider IS NOT NULL
GROUP BY ROLLUP (t.workspace, t."database")
