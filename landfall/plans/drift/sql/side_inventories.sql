-- uses: moves, normalize_secret_scopes, normalize_instance_pools, normalize_clusters
-- uses: normalize_jobs, normalize_groups, normalize_users, normalize_objects
WITH stacked AS (
    SELECT workspace, 'secret_scopes' AS resource, name, to_json(r) AS settings
    FROM normalize_secret_scopes AS r
    UNION ALL SELECT workspace, 'instance_pools', name, to_json(r)
              FROM normalize_instance_pools AS r
    UNION ALL SELECT workspace, 'clusters', cluster_name, to_json(r) FROM normalize_clusters AS r
    UNION ALL SELECT workspace, 'jobs', job_name, to_json(r) FROM normalize_jobs AS r
    UNION ALL SELECT workspace, 'groups', displayName, '{}' FROM normalize_groups
    UNION ALL SELECT workspace, 'users', userName, to_json(r) FROM normalize_users AS r
    UNION ALL SELECT workspace, 'objects', file_path, json_object('file_type', file_type)
              FROM normalize_objects
)
SELECT migration_id, side, resource, name,
       CAST(json_merge_patch('{}', json_merge_patch(settings,
            '{"workspace": null, "name": null, "cluster_name": null, "job_name": null,
              "userName": null}')) AS VARCHAR) AS settings_json
FROM (SELECT migration_id, unnest(['source', 'target']) AS side,
             unnest([source, target]) AS workspace
      FROM moves)
JOIN stacked USING (workspace)
