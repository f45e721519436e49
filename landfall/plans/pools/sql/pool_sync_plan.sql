-- uses: moves, configured_pools
WITH compared AS (
    SELECT migration_id, s.name AS pool_name, count(DISTINCT s.vals) AS variants,
           min(t.id) FILTER (t.vals = s.vals) AS equal_id, min(t.id) AS namesake_id,
           min(s.config_json) AS config
    FROM moves JOIN configured_pools AS s ON s.workspace = source AND s.is_keyed
    LEFT JOIN configured_pools AS t ON t.workspace = target AND t.name = s.name AND t.is_keyed
    GROUP BY ALL
)
SELECT migration_id, pool_name,
       CASE WHEN variants > 1 THEN 'CONFLICT' WHEN equal_id IS NOT NULL THEN 'KEEP'
            WHEN namesake_id IS NOT NULL THEN 'EDIT' ELSE 'CREATE' END AS action,
       CASE action WHEN 'KEEP' THEN equal_id WHEN 'EDIT' THEN namesake_id END AS target_pool_id,
       if(action IN ('EDIT', 'CREATE'), config, NULL) AS config_json
FROM compared
