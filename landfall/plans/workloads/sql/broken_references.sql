-- uses: records, keyed_records, job_tasks, tree_entries
WITH wanted AS (
    SELECT workspace, 'jobs' AS resource, job_id AS record_id,
           unnest(['cluster', 'job', 'notebook']) AS ref_kind,
           unnest([cluster_id, called_id, notebook]) AS ref_value
    FROM job_tasks
    UNION SELECT workspace, resource, id, 'pool', e ->> 'instance_pool_id'
          FROM keyed_records WHERE resource = 'clusters'
), present AS (
    SELECT workspace, CASE resource WHEN 'clusters' THEN 'cluster' WHEN 'jobs' THEN 'job'
                                    WHEN 'instance_pools' THEN 'pool' END AS ref_kind,
           id AS ref_value
    FROM records
    UNION SELECT workspace, 'notebook', file_path FROM tree_entries WHERE file_type = 'NOTEBOOK'
)
SELECT * FROM wanted ANTI JOIN present USING (workspace, ref_kind, ref_value)
WHERE ref_value IS NOT NULL
