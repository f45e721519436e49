-- uses: workspace_commits
WITH dated AS (SELECT *, CAST(utc_time AS DATE) AS day FROM workspace_commits)
SELECT *, (SELECT count(DISTINCT location) FROM dated AS w
           WHERE w.workspace = d.workspace AND w.day BETWEEN d.day - 6 AND d.day)
       AS active_locations_7d
FROM (SELECT workspace, day, count(*) AS commits, CAST(sum(num_rows) AS BIGINT) AS rows_written,
             count(DISTINCT location) AS active_locations
      FROM dated GROUP BY ALL) AS d
