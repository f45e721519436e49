-- uses: moves, keyed_records
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY workspace, resource, vals) AS equals,
           count(*) OVER (PARTITION BY workspace, resource, name) AS namesakes
    FROM keyed_records WHERE resource NOT IN ('secret_scopes', 'objects')
), matched AS (
    SELECT migration_id, s.resource, s.id AS source_id, count(t.id) AS candidates,
           min(t.id) FILTER (s.equals = 1 AND t.equals = 1 AND s.vals IS NOT DISTINCT FROM t.vals)
               AS same_id,
           min(t.id) FILTER (s.namesakes = 1 AND t.namesakes = 1) AS name_id
    FROM moves JOIN counted AS s ON s.workspace = source
    LEFT JOIN counted AS t ON t.workspace = target AND t.resource = s.resource AND t.name = s.name
    GROUP BY ALL
)
SELECT migration_id, resource, source_id, coalesce(same_id, name_id) AS target_id,
       CASE WHEN same_id IS NOT NULL THEN 'SAME' WHEN name_id IS NOT NULL THEN 'NAME'
            WHEN candidates > 0 THEN 'AMBIGUOUS' ELSE 'MISSING' END AS match_rule
FROM matched
