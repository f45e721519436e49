-- uses: first_pages, records
SELECT workspace, resource, current_pages, bad_pages, coalesce(valid, 0) AS records,
       CAST(elements - coalesce(valid, 0) AS BIGINT) AS bad_elements
FROM (SELECT workspace, resource, count(*) AS current_pages,
             count(*) FILTER (state != 'GOOD') AS bad_pages, sum(len(entries)) AS elements
      FROM first_pages GROUP BY ALL)
LEFT JOIN (SELECT workspace, resource, count(*) AS valid FROM records GROUP BY ALL)
USING (workspace, resource)
