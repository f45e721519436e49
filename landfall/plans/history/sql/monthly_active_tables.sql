-- The exact counts behind the monthly estimates.
-- uses: exported_commits
WITH dated AS (SELECT *, CAST(date_trunc('month', utc_time) AS DATE) AS month FROM exported_commits)
SELECT month, count(DISTINCT location) AS active_locations,
       count(DISTINCT user_name) AS active_writers,
       (SELECT count(DISTINCT location) FROM dated AS e
        WHERE e.month <= d.month) AS locations_to_date
FROM dated AS d GROUP BY month
