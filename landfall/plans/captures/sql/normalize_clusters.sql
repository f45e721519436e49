-- uses: records
SELECT workspace, name AS cluster_name, vals[2] AS dbr_version,
       CAST(vals[3] AS BIGINT) AS first_on_demand, vals[4] AS availability,
       CAST(vals[5] AS BIGINT) AS autotermination_minutes, vals[6] AS instance_type
FROM records WHERE resource = 'clusters'
