-- uses: pool_requests
SELECT migration_id, source_pool_id, count(*) AS attempts,
       count(DISTINCT created_id) AS pools_created,
       first(created_id ORDER BY sent_at, request_id) FILTER (created_id IS NOT NULL)
           AS created_pool_id,
       min(sent_at) FILTER (created_id IS NOT NULL) AS created_at,
       CASE pools_created WHEN 0 THEN 'FAILED' WHEN 1 THEN 'CREATED' ELSE 'DUPLICATED' END
           AS outcome
FROM pool_requests GROUP BY migration_id, source_pool_id
