-- Each migration's source tables with their namesake in the target, if there is one.
-- uses: moves, dated_tables
WITH named AS (
    SELECT * FROM dated_tables
    QUALIFY table_id = max(table_id) OVER (PARTITION BY workspace, "catalog", "database", "table")
)
SELECT migration_id, s.table_id, t.table_id AS target_id, s.provider AS source_provider,
       t.provider AS target_provider, s.last_commit_at
FROM moves JOIN named AS s ON s.workspace = source
LEFT JOIN named AS t ON t.workspace = target AND t."catalog" = s."catalog"
                    AND t."database" = s."database" AND t."table" = s."table"
