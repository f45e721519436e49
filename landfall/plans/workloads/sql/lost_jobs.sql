-- Each migration's keyed source jobs whose name no target job bears.
-- uses: moves, keyed_records, normalize_jobs
SELECT migration_id, cutover_at, s.id AS job_id, s.name AS job_name, s.vals[4] AS cron_schedule,
       s.vals[5] AS timezone
FROM moves JOIN keyed_records AS s ON s.workspace = source AND s.resource = 'jobs'
ANTI JOIN normalize_jobs AS t ON t.workspace = target AND t.job_name = s.name
