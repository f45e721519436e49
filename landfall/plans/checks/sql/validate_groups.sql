-- uses: moves, normalize_groups
SELECT migration_id, s.displayName AS missing_group
FROM moves JOIN normalize_groups AS s ON s.workspace = source
ANTI JOIN normalize_groups AS t ON t.workspace = target AND t.displayName = s.displayName
