-- uses: table_pairs
SELECT migration_id, table_id, if(target_id IS NULL, 'MISSING', 'PROVIDER_CHANGED') AS problem,
       source_provider, target_provider, last_commit_at
FROM table_pairs WHERE target_id IS NULL OR source_provider IS DISTINCT FROM target_provider
