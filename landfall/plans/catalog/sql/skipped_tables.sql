-- uses: described_tables, table_last_used
SELECT table_id, workspace, "database", "table",
       if(provider IS NULL, 'NO_PROVIDER', 'NO_HISTORY') AS reason
FROM described_tables ANTI JOIN table_last_used USING (table_id)
