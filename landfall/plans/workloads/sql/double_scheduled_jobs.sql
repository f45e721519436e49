-- uses: moves, keyed_records
WITH live AS (
    SELECT * FROM keyed_records
    WHERE resource = 'jobs' AND vals[4] IS NOT NULL
      AND (e ->> '$.settings.schedule.pause_status') IS DISTINCT FROM 'PAUSED'
)
SELECT migration_id, s.name AS job_name, count(DISTINCT s.id) AS source_jobs,
       count(DISTINCT t.id) AS target_jobs, bool_or(s.vals[4:5] = t.vals[4:5]) AS same_schedule
FROM moves JOIN live AS s ON s.workspace = source
JOIN live AS t ON t.workspace = target AND t.name = s.name
GROUP BY ALL
