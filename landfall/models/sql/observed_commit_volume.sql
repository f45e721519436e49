-- The counts that stand beside the volume forecast.
-- uses: exported_commits
SELECT location,
       count(*) FILTER (utc_time >= '2024-11-06' AND utc_time < '2024-12-04') AS previous_commits,
       count(*) FILTER (utc_time >= '2024-12-04' AND utc_time < '2025-01-01') AS actual_commits
FROM exported_commits GROUP BY location HAVING min(utc_time) < '2024-12-04'
