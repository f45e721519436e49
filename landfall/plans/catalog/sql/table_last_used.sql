-- uses: described_tables
SELECT table_id, workspace, "database", "table", provider = 'delta' AS delta_format,
       if(provider = 'delta', CAST(last_commit_at AT TIME ZONE 'UTC' AS VARCHAR), 'UNKNOWN')
           AS last_used_timestamp
FROM described_tables
WHERE provider != 'delta' OR (provider = 'delta' AND last_commit_at IS NOT NULL)
