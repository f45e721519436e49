-- uses: lasting_tables, scan_commit_logs
SELECT table_id, workspace, "catalog", "database", "table",
       version, committed_at, operation, user_name
FROM lasting_tables JOIN scan_commit_logs USING (location) WHERE provider = 'delta'
