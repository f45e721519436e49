-- uses: moves, normalize_secret_scopes
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_secret_scopes AS r ON workspace = source
EXCEPT ALL
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_secret_scopes AS r ON workspace = target
