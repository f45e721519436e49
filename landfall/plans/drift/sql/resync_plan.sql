-- uses: moves, crawl_keyed_records, sound_listings
WITH dated AS (
    SELECT workspace, resource, name, to_json(vals) AS state, round_no = 0 AS is_first,
           round_no = max(round_no) OVER (PARTITION BY workspace, resource, id)
           AND NOT EXISTS (SELECT 1 FROM sound_listings AS s
                           WHERE s.workspace = r.workspace AND s.resource = r.resource
                             AND s.round_no > r.round_no) AS is_present
    FROM crawl_keyed_records AS r WHERE resource != 'objects'
), states AS (
    SELECT workspace, resource, name,
           list_sort(list(DISTINCT state) FILTER (is_first)) AS before,
           list_sort(list(DISTINCT state) FILTER (is_present)) AS present
    FROM dated GROUP BY ALL
)
SELECT migration_id, s.resource, s.name,
       CASE WHEN s.before IS NULL THEN 'ADDED' WHEN s.present IS NULL THEN 'REMOVED'
            ELSE 'EDITED' END AS change,
       CASE WHEN t.present IS NOT DISTINCT FROM s.present THEN 'NONE'
            WHEN t.present IS NOT DISTINCT FROM s.before THEN 'APPLY'
            ELSE 'CONFLICT' END AS action
FROM moves JOIN states AS s ON s.workspace = source
LEFT JOIN states AS t ON t.workspace = target AND t.resource = s.resource AND t.name = s.name
WHERE s.before IS DISTINCT FROM s.present
