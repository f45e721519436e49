-- Each response of each crawl once, with its state and its array entries.
WITH known AS (
    SELECT DISTINCT round_no, response_id, resource, page, status, captured_at,
           if(ends_with(workspace, '/'), workspace, workspace || '/') AS workspace,
           if(resource = 'objects', request_path, NULL) AS request_path,
           if(status < 400 AND json_valid(body), body, 'null') AS document,
           CASE resource WHEN 'secret_scopes' THEN '$.scopes'
                         WHEN 'groups' THEN '$.Resources'
                         WHEN 'users' THEN '$.Resources'
                         ELSE '$.' || resource END AS envelope
    FROM (SELECT *, 0 AS round_no FROM listings UNION ALL BY NAME SELECT * FROM relistings)
    WHERE resource IN
          ('secret_scopes', 'instance_pools', 'clusters', 'jobs', 'groups', 'users', 'objects')
)
SELECT * EXCLUDE (document, envelope),
       CASE WHEN resource = 'objects' AND status = 404 THEN 'GOOD'
            WHEN status IS NULL OR status >= 400 THEN 'FAILED'
            WHEN json_type(document) = 'OBJECT'
                 AND coalesce(json_type(document, envelope), 'NULL') IN ('NULL', 'ARRAY')
                THEN 'GOOD'
            ELSE 'MALFORMED' END AS state,
       if(json_type(document, envelope) = 'ARRAY',
          json_extract(json_extract(document, envelope), '$[*]'), []) AS entries
FROM known
