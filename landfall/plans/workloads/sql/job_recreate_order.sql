-- uses: keyed_records, job_calls
WITH RECURSIVE reached AS (
    SELECT * FROM job_calls
    UNION SELECT r.workspace, r.job_id, c.called_id
          FROM reached AS r JOIN job_calls AS c
            ON c.workspace = r.workspace AND c.job_id = r.called_id
), caught AS (
    SELECT r.workspace, r.job_id FROM reached AS r
    JOIN reached AS c
      ON c.workspace = r.workspace AND c.job_id = r.called_id AND c.called_id = c.job_id
), jobs AS (SELECT workspace, id AS job_id FROM keyed_records WHERE resource = 'jobs'),
paths AS (
    SELECT workspace, job_id, job_id AS last_id, 0 AS calls
    FROM jobs ANTI JOIN caught USING (workspace, job_id)
    UNION SELECT p.workspace, p.job_id, c.called_id, calls + 1
          FROM paths AS p JOIN job_calls AS c ON c.workspace = p.workspace AND c.job_id = p.last_id
)
SELECT workspace, job_id, max(calls) AS stage, max(calls) IS NULL AS blocked
FROM jobs LEFT JOIN paths USING (workspace, job_id) GROUP BY ALL
