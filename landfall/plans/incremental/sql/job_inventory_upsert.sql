-- uses: crawl_keyed_records, sound_listings
SELECT workspace, id AS job_id, vals[1] AS job_name, vals[2] AS job_type, vals[3] AS job_format,
       vals[4] AS cron_schedule, vals[5] AS timezone, CAST(vals[6] AS BIGINT) AS timeout_seconds,
       first_round, last_round,
       EXISTS (SELECT 1 FROM sound_listings AS s WHERE s.workspace = j.workspace
               AND s.resource = 'jobs' AND s.round_no > last_round) AS deleted
FROM (SELECT workspace, id, arg_max(vals, round_no) AS vals, min(round_no) AS first_round,
             max(round_no) AS last_round
      FROM crawl_keyed_records WHERE resource = 'jobs' GROUP BY ALL) AS j
