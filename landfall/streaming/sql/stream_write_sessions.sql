-- uses: exported_commits
WITH marked AS (
    SELECT *, epoch_us(committed_at) - epoch_us(lag(committed_at) OVER in_order) > 1800000000
        AS opens
    FROM exported_commits WINDOW in_order AS (PARTITION BY location ORDER BY committed_at, version)
)
SELECT location, min(committed_at) AS session_start, max(committed_at) AS session_end,
       count(*) AS commits, CAST(sum(num_rows) AS BIGINT) AS rows_written
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY committed_at, version)
                    AS session_no FROM marked)
GROUP BY location, session_no
