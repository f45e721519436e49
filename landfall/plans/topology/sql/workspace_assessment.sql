-- uses: first_pages, crawl_elements, sound_listings, catalog_entries, dated_tables
WITH facts AS (
    SELECT workspace, resource AS kind, problem IS NULL AS usable
    FROM crawl_elements WHERE round_no = 0
    UNION ALL BY NAME
    SELECT p.workspace, p.resource AS kind, s.round_no IS NOT NULL AS whole
    FROM first_pages AS p LEFT JOIN sound_listings AS s
      ON s.round_no = 0 AND s.workspace = p.workspace AND s.resource = p.resource
     AND s.request_path IS NOT DISTINCT FROM p.request_path
    UNION ALL BY NAME
    SELECT c.workspace, 'tables' AS kind, information IS NOT NULL AS whole
    FROM catalog_entries AS c JOIN table_info USING (table_id)
    UNION ALL BY NAME
    SELECT workspace, 'tables' AS kind, last_commit_at,
           provider IS NOT NULL AND (provider != 'delta' OR last_commit_at IS NOT NULL) AS usable
    FROM dated_tables WHERE "catalog" = 'hive_metastore'
), kinds AS (
    SELECT DISTINCT workspace,
           unnest(['secret_scopes', 'instance_pools', 'clusters', 'jobs', 'groups', 'users',
                   'objects', 'tables']) AS kind
    FROM facts
)
SELECT workspace, kind, count(*) FILTER (usable) AS items, count(*) FILTER (NOT usable) AS left_out,
       coalesce(bool_and(whole), false) AS complete, max(last_commit_at) AS last_used_at
FROM kinds LEFT JOIN facts USING (workspace, kind) GROUP BY workspace, kind
