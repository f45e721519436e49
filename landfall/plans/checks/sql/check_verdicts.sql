-- uses: moves, check_order, records, home_files
-- uses: validate_secret_scopes, validate_instance_pools, validate_clusters, validate_jobs
-- uses: validate_groups, validate_users, validate_init_scripts, validate_home_files
WITH taken AS (
    SELECT workspace AS source, check_name, count(*) AS n
    FROM (SELECT workspace, resource AS check_name FROM records
          UNION ALL SELECT workspace, 'init_scripts' FROM records
                    WHERE request_path = '/FileStore/scripts'
          UNION ALL SELECT workspace, 'home_files' FROM home_files)
    GROUP BY ALL
), missing AS (
    SELECT migration_id, check_name, count(*) AS n
    FROM (SELECT migration_id, 'secret_scopes' AS check_name FROM validate_secret_scopes
          UNION ALL SELECT migration_id, 'instance_pools' FROM validate_instance_pools
          UNION ALL SELECT migration_id, 'clusters' FROM validate_clusters
          UNION ALL SELECT migration_id, 'jobs' FROM validate_jobs
          UNION ALL SELECT migration_id, 'groups' FROM validate_groups
          UNION ALL SELECT migration_id, 'users' FROM validate_users
          UNION ALL SELECT migration_id, 'init_scripts' FROM validate_init_scripts
          UNION ALL SELECT migration_id, 'home_files' FROM validate_home_files)
    GROUP BY ALL
)
SELECT migration_id, check_name, coalesce(taken.n, 0) AS source_count,
       coalesce(missing.n, 0) AS missing_count, missing.n IS NULL AS matches
FROM (SELECT *, unnest((SELECT list(check_name) FROM check_order)) AS check_name FROM moves)
LEFT JOIN taken USING (source, check_name)
LEFT JOIN missing USING (migration_id, check_name)
