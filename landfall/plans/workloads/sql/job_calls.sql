-- The distinct calls between keyed jobs of one workspace.
-- uses: keyed_records, job_tasks
SELECT DISTINCT t.workspace, job_id, called_id FROM job_tasks AS t
JOIN keyed_records AS j ON j.resource = 'jobs' AND j.workspace = t.workspace AND j.id = called_id
