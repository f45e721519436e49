-- uses: moves, check_order, check_verdicts, homes, sound_listings
WITH steps AS (SELECT * FROM check_verdicts JOIN check_order USING (check_name)),
sides AS (SELECT migration_id, unnest([source, target]) AS workspace FROM moves),
needed AS (
    SELECT migration_id, step, workspace, if(step < 6, check_name, 'objects') AS resource,
           CASE step WHEN 6 THEN '/FileStore/scripts' WHEN 7 THEN '/Users' END AS request_path
    FROM steps JOIN sides USING (migration_id)
    UNION ALL SELECT migration_id, 7, workspace, 'objects', home
              FROM sides JOIN homes USING (workspace)
), stops AS (
    SELECT migration_id, min(step) AS stop
    FROM needed AS n ANTI JOIN sound_listings AS s
      ON s.round_no = 0 AND s.workspace = n.workspace AND s.resource = n.resource
     AND s.request_path IS NOT DISTINCT FROM n.request_path
    GROUP BY ALL
), runs AS (
    SELECT migration_id, min(check_name) FILTER (step = stop) AS stopped_at,
           CAST(count(*) FILTER (NOT matches AND step < coalesce(stop, 8)) AS INTEGER)
               AS failed_checks
    FROM steps LEFT JOIN stops USING (migration_id) GROUP BY ALL
)
SELECT migration_id,
       CASE WHEN stopped_at IS NOT NULL THEN 'ABORTED' WHEN failed_checks > 0 THEN 'MISMATCH'
            ELSE 'PASSED' END AS outcome,
       stopped_at, failed_checks
FROM runs
