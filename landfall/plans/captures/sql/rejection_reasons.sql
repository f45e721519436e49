-- The quarantine without the text of the offending elements, which may take any form.
-- uses: first_pages, crawl_elements
SELECT response_id, -1 AS position, workspace, resource, request_path, page,
       if(state = 'FAILED', 'BAD_STATUS', 'MALFORMED') AS reason
FROM first_pages WHERE state != 'GOOD'
UNION ALL
SELECT response_id, position, workspace, resource, request_path, page, problem
FROM crawl_elements WHERE round_no = 0 AND problem IS NOT NULL
