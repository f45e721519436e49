-- uses: moves, configured_pools, pool_requests
SELECT m.migration_id, p.id AS source_pool_id, p.name AS pool_name, count(request_id) AS attempts,
       last(status ORDER BY sent_at, request_id) AS last_status, config_json
FROM moves AS m JOIN configured_pools AS p ON p.workspace = m.source AND p.is_keyed
LEFT JOIN pool_requests AS r ON r.migration_id = m.migration_id AND r.source_pool_id = p.id
GROUP BY m.migration_id, p.id, p.name, config_json HAVING count(created_id) = 0
