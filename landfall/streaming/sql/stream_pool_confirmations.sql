-- uses: moves, pool_requests, responses
WITH sightings AS (
    SELECT workspace, captured_at, unnest(entries) ->> 'instance_pool_id' AS pool_id
    FROM responses WHERE resource = 'instance_pools'
)
SELECT request_id, migration_id, created_id AS created_pool_id, min(captured_at) AS confirmed_at
FROM pool_requests JOIN moves USING (migration_id)
LEFT JOIN sightings ON workspace = target AND pool_id = created_id
                   AND captured_at BETWEEN sent_at AND sent_at + INTERVAL 168 HOURS
WHERE created_id IS NOT NULL GROUP BY ALL
