-- uses: moves, normalize_users
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_users AS r ON workspace = source
EXCEPT ALL
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_users AS r ON workspace = target
