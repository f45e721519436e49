-- The pool records with their create request, and whether they are the last of their id.
-- uses: records
SELECT workspace, id, name, vals,
       id IS NOT NULL
           AND row_number() OVER (PARTITION BY workspace, id ORDER BY page DESC, position DESC) = 1
           AS is_keyed,
       CAST(json_object(
           'instance_pool_name', name,
           'node_type_id', vals[3],
           'min_idle_instances', CAST(vals[2] AS BIGINT),
           'idle_instance_autotermination_minutes', CAST(vals[4] AS BIGINT),
           'azure_attributes', json_object('availability', vals[5]),
           'enable_elastic_disk', CAST(vals[6] AS BOOLEAN)) AS VARCHAR) AS config_json
FROM records WHERE resource = 'instance_pools'
