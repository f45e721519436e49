-- uses: keyed_records, job_calls
WITH RECURSIVE jobs AS (SELECT workspace, id AS job_id FROM keyed_records WHERE resource = 'jobs'),
writers AS (SELECT DISTINCT workspace, job_id, location
            FROM jobs JOIN table_history USING (job_id)),
links AS (
    SELECT workspace, job_id AS one, called_id AS other FROM job_calls
    UNION SELECT workspace, called_id, job_id FROM job_calls
    UNION SELECT workspace, a.job_id, b.job_id
          FROM writers AS a JOIN writers AS b USING (workspace, location)
), together AS (
    SELECT workspace, job_id, job_id AS one FROM jobs
    UNION SELECT workspace, job_id, other FROM together JOIN links USING (workspace, one)
)
SELECT workspace, job_id, min(one) AS unit_id, count(*) AS unit_size FROM together GROUP BY ALL
