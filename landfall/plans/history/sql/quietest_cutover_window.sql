-- uses: workspace_commits
SELECT workspace, CAST(start_hour AS INTEGER) AS start_hour,
       count(*) FILTER ((hour_of_week - start_hour + 168) % 168 < 4) AS window_commits,
       count(*) AS total_commits
FROM (SELECT workspace, (isodow(utc_time) - 1) * 24 + hour(utc_time) AS hour_of_week,
             unnest(range(168)) AS start_hour
      FROM workspace_commits) AS c
GROUP BY workspace, c.start_hour
QUALIFY row_number() OVER (PARTITION BY workspace ORDER BY window_commits, c.start_hour) = 1
