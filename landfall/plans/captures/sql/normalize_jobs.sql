-- uses: records
SELECT workspace, name AS job_name, vals[2] AS job_type, vals[3] AS job_format,
       vals[4] AS cron_schedule, vals[5] AS timezone, CAST(vals[6] AS BIGINT) AS timeout_seconds
FROM records WHERE resource = 'jobs'
