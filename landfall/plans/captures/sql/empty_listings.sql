-- uses: first_pages
SELECT workspace, resource, request_path FROM first_pages
GROUP BY ALL HAVING bool_and(state = 'GOOD' AND len(entries) = 0)
