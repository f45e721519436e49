-- uses: namesake_pairs, job_tasks
WITH pairs AS (SELECT * FROM namesake_pairs WHERE resource = 'jobs'),
firsts AS (
    SELECT * FROM job_tasks WHERE task_key IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY workspace, job_id, task_key)
)
SELECT migration_id, name AS job_name, task_key,
       CASE WHEN t.place IS NULL THEN 'REMOVED' WHEN s.place IS NULL THEN 'ADDED'
            ELSE 'CHANGED' END AS change,
       s.notebook AS source_notebook, t.notebook AS target_notebook
FROM (SELECT * FROM pairs JOIN firsts ON workspace = source AND job_id = source_id) AS s
FULL JOIN (SELECT * FROM pairs JOIN firsts ON workspace = target AND job_id = target_id) AS t
USING (migration_id, name, task_key)
WHERE s.place IS NULL OR t.place IS NULL OR s.notebook IS DISTINCT FROM t.notebook
