-- uses: moves, keyed_records, job_tasks, list_files
WITH uses AS (
    SELECT workspace, id, unnest(e ->> '$.init_scripts[*].destination') AS script_path
    FROM keyed_records WHERE resource = 'clusters'
)
SELECT migration_id, script_path, count(DISTINCT u.id) AS clusters, count(DISTINCT j.job_id) AS jobs
FROM moves JOIN uses AS u ON u.workspace = target
SEMI JOIN list_files AS s ON s.workspace = source AND s.file_path = script_path
ANTI JOIN list_files AS t ON t.workspace = target AND t.file_path = script_path
LEFT JOIN job_tasks AS j ON j.workspace = target AND j.cluster_id = u.id
GROUP BY ALL
