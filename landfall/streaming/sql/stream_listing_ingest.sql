-- uses: first_pages
SELECT response_id, workspace, resource, request_path, page, captured_at, state,
       len(entries) AS elements
FROM first_pages
