-- uses: records
SELECT workspace, name, CAST(vals[2] AS BIGINT) AS min_idle_instances, vals[3] AS node_type_id,
       CAST(vals[4] AS BIGINT) AS autotermination_minutes, vals[5] AS instance_availability,
       CAST(vals[6] AS BOOLEAN) AS elastic_disk_enabled
FROM records WHERE resource = 'instance_pools'
