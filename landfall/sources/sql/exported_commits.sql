-- Each exported commit once.
SELECT DISTINCT * EXCLUDE (metrics), coalesce(metrics.num_rows, 0) AS num_rows,
       committed_at AT TIME ZONE 'UTC' AS utc_time,
       coalesce(operation, '') NOT IN ('OPTIMIZE', 'VACUUM END', 'SET TBLPROPERTIES')
           AS changes_data
FROM table_history
