-- uses: moves, normalize_clusters
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_clusters AS r ON workspace = source
EXCEPT ALL
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_clusters AS r ON workspace = target
