-- The elements of each crawl, with their compared values as text and what is wrong with them.
-- uses: crawl_pages
WITH listed AS (
    SELECT round_no, response_id, workspace, resource, request_path, page,
           CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS position, unnest(entries) AS e
    FROM crawl_pages
), described AS (
    SELECT *,
        (e ->> 'backend_type') = 'AZURE_KEYVAULT' AS vault,
        CASE resource
            WHEN 'secret_scopes' THEN [
                e ->> 'name', CAST((e ->> 'backend_type') = 'PLATFORM' AS VARCHAR),
                CAST(vault AS VARCHAR), if(vault, e ->> '$.keyvault_metadata.resource_id', NULL),
                if(vault, e ->> '$.keyvault_metadata.dns_name', NULL)]
            WHEN 'instance_pools' THEN [
                e ->> 'instance_pool_name', e ->> 'min_idle_instances', e ->> 'node_type_id',
                e ->> 'idle_instance_autotermination_minutes',
                e ->> '$.azure_attributes.availability', e ->> 'enable_elastic_disk']
            WHEN 'clusters' THEN [
                e ->> 'cluster_name', e ->> 'spark_version',
                e ->> '$.azure_attributes.first_on_demand', e ->> '$.azure_attributes.availability',
                e ->> 'autotermination_minutes', e ->> 'node_type_id']
            WHEN 'jobs' THEN [
                e ->> '$.settings.name', e ->> 'job_type', e ->> '$.settings.format',
                e ->> '$.settings.schedule.quartz_cron_expression',
                e ->> '$.settings.schedule.timezone_id', e ->> '$.settings.timeout_seconds']
            WHEN 'groups' THEN [e ->> 'displayName']
            WHEN 'users' THEN [e ->> 'userName', e ->> 'displayName', e ->> 'active']
            WHEN 'objects' THEN [e ->> 'path', e ->> 'object_type']
        END AS vals,
        CASE resource
            WHEN 'secret_scopes' THEN if(vault, vals, vals[1:3])
            WHEN 'jobs' THEN [vals[1], vals[3]]
                             || if((e ->> '$.settings.schedule') IS NULL, [], vals[4:5])
            WHEN 'users' THEN [vals[1], vals[3]]
            ELSE vals
        END AS required,
        CASE resource
            WHEN 'secret_scopes' THEN if(vault, [json_type(e, 'keyvault_metadata')], [])
            WHEN 'instance_pools' THEN [json_type(e, 'azure_attributes')]
            WHEN 'clusters' THEN [json_type(e, 'azure_attributes')]
            WHEN 'jobs' THEN [json_type(e, 'settings'), json_type(e, '$.settings.schedule')]
            ELSE []
        END AS objects,
        CASE resource
            WHEN 'instance_pools' THEN [json_type(e, 'min_idle_instances'),
                                        json_type(e, 'idle_instance_autotermination_minutes')]
            WHEN 'clusters' THEN [json_type(e, '$.azure_attributes.first_on_demand'),
                                  json_type(e, 'autotermination_minutes')]
            WHEN 'jobs' THEN [json_type(e, '$.settings.timeout_seconds')]
            ELSE []
        END AS integers,
        CASE resource
            WHEN 'instance_pools' THEN [json_type(e, 'enable_elastic_disk')]
            WHEN 'users' THEN [json_type(e, 'active')]
            ELSE []
        END AS booleans
    FROM listed
)
SELECT * EXCLUDE (vault, required, objects, integers, booleans), vals[1] AS name,
       e ->> CASE resource WHEN 'secret_scopes' THEN 'name'
                           WHEN 'instance_pools' THEN 'instance_pool_id'
                           WHEN 'clusters' THEN 'cluster_id'
                           WHEN 'jobs' THEN 'job_id'
                           WHEN 'objects' THEN 'object_id'
                           ELSE 'id' END AS id,
       CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT'
                 OR NOT list_has_all(['NULL', 'OBJECT'], objects)
                 OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], integers)
                 OR NOT list_has_all(['NULL', 'BOOLEAN'], booleans) THEN 'MALFORMED'
            WHEN list_count(required) < len(required) THEN 'MISSING_FIELD' END AS problem
FROM described
