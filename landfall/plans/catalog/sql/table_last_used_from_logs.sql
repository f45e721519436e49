-- uses: lasting_tables, scan_commit_logs
SELECT table_id, workspace, "database", "table", provider = 'delta' AS delta_format,
       if(provider = 'delta', CAST(last_commit_at AT TIME ZONE 'UTC' AS VARCHAR), 'UNKNOWN')
           AS last_used_timestamp
FROM lasting_tables
LEFT JOIN (SELECT location, max(committed_at) AS last_commit_at FROM scan_commit_logs GROUP BY ALL)
USING (location)
WHERE "catalog" = 'hive_metastore'
  AND (provider != 'delta' OR (provider = 'delta' AND last_commit_at IS NOT NULL))
