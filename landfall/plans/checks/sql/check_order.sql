-- The checks in the order in which they run.
SELECT unnest(['secret_scopes', 'instance_pools', 'clusters', 'jobs', 'groups', 'users',
               'init_scripts', 'home_files']) AS check_name,
       unnest(range(8)) AS step
