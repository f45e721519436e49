-- The exact share of job names common to any two workspaces that have one in common.
-- uses: normalize_jobs
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY workspace) AS size
    FROM (SELECT DISTINCT workspace, job_name FROM normalize_jobs)
)
SELECT a.workspace AS workspace_a, b.workspace AS workspace_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM names AS a JOIN names AS b ON a.job_name = b.job_name AND a.workspace < b.workspace
GROUP BY a.workspace, b.workspace, a.size, b.size
