-- What the dormancy model tries to predict.
-- uses: exported_commits
SELECT location, NOT bool_or(utc_time >= '2024-10-03' AND utc_time < '2025-01-01') AS dormant
FROM exported_commits GROUP BY location HAVING min(utc_time) < '2024-10-03'
