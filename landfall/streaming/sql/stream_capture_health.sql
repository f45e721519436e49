-- uses: responses
SELECT make_timestamp((epoch_us(captured_at) // 900000000 - back) * 900000000) AT TIME ZONE 'UTC'
           AS window_start,
       resource, count(*) AS responses, count(*) FILTER (state = 'FAILED') AS failed,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (state = 'FAILED') / count(*) AS failure_rate
FROM (SELECT *, unnest(range(4)) AS back FROM responses WHERE round_no = 0)
GROUP BY 1, 2
