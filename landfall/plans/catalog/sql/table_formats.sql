-- uses: lasting_tables
SELECT table_id, workspace, "catalog", "database", "table", provider,
       provider = 'delta' AS delta_format
FROM lasting_tables WHERE provider IS NOT NULL
