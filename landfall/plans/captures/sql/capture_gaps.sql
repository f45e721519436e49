-- uses: moves, first_pages, tree_entries
WITH sides AS (SELECT source AS workspace FROM moves UNION SELECT target FROM moves),
expected AS (
    SELECT workspace,
           unnest(['secret_scopes', 'instance_pools', 'clusters', 'jobs', 'groups', 'users'])
               AS resource,
           CAST(NULL AS VARCHAR) AS request_path
    FROM sides
    UNION SELECT workspace, 'objects', unnest(['/Users', '/FileStore/scripts', '/Shared'])
          FROM sides
    UNION SELECT workspace, 'objects', file_path
          FROM tree_entries JOIN sides USING (workspace) WHERE file_type = 'DIRECTORY'
), found AS (
    SELECT x.*, p.page, p.state
    FROM expected AS x LEFT JOIN first_pages AS p
      ON p.workspace = x.workspace AND p.resource = x.resource
     AND p.request_path IS NOT DISTINCT FROM x.request_path
)
SELECT workspace, resource, request_path, coalesce(page, 0) AS page,
       if(state IS NULL, 'NOT_CAPTURED', 'PAGE_BAD') AS problem
FROM found WHERE state IS DISTINCT FROM 'GOOD'
UNION ALL (
    SELECT workspace, resource, request_path, CAST(unnest(range(last)) AS INTEGER), 'PAGE_MISSING'
    FROM (SELECT workspace, resource, request_path, max(page) AS last FROM found GROUP BY ALL)
    EXCEPT SELECT workspace, resource, request_path, page, 'PAGE_MISSING' FROM found
)
