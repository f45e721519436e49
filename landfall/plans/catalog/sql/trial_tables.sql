-- uses: lasting_tables
SELECT table_id, workspace, "database", "table" FROM lasting_tables
WHERE "catalog" = 'hive_metastore'
QUALIFY dense_rank() OVER (PARTITION BY workspace ORDER BY "database") <= 5
