-- The measures by which tables are sorted into activity tiers.
-- uses: exported_commits
SELECT location, count(*) AS commits, count(DISTINCT CAST(utc_time AS DATE)) AS active_days,
       CAST(DATE '2025-01-01' - CAST(max(utc_time) AS DATE) AS INTEGER) AS idle_days
FROM exported_commits WHERE utc_time < '2025-01-01' GROUP BY location
