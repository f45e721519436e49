-- uses: namesake_pairs
SELECT * FROM (
    SELECT migration_id, resource, name,
           unnest(CASE resource
               WHEN 'secret_scopes' THEN ['name', 'platform_scope', 'azure_keyvault_scope',
                                          'keyvault_resource_id', 'keyvault_dns_name']
               WHEN 'instance_pools' THEN ['name', 'min_idle_instances', 'node_type_id',
                                           'autotermination_minutes', 'instance_availability',
                                           'elastic_disk_enabled']
               WHEN 'clusters' THEN ['cluster_name', 'dbr_version', 'first_on_demand',
                                     'availability', 'autotermination_minutes', 'instance_type']
               WHEN 'jobs' THEN ['job_name', 'job_type', 'job_format', 'cron_schedule', 'timezone',
                                 'timeout_seconds']
               WHEN 'groups' THEN ['displayName']
               WHEN 'users' THEN ['userName', 'displayName', 'active'] END) AS field,
           unnest(source_values) AS source_value, unnest(target_values) AS target_value
    FROM namesake_pairs
) WHERE source_value IS DISTINCT FROM target_value
