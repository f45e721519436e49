-- uses: moves, normalize_instance_pools
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_instance_pools AS r ON workspace = source
EXCEPT ALL
SELECT migration_id, r.* EXCLUDE (workspace)
FROM moves JOIN normalize_instance_pools AS r ON workspace = target
