-- uses: moves, normalize_jobs
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_jobs AS r ON workspace = source
EXCEPT ALL
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_jobs AS r ON workspace = target
