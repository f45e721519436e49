-- The listings of each crawl that have every page, all good and full of records.
-- uses: crawl_pages, crawl_elements
SELECT round_no, workspace, resource, request_path FROM crawl_pages
GROUP BY ALL HAVING bool_and(state = 'GOOD') AND min(page) = 0 AND count(*) = max(page) + 1
EXCEPT
SELECT round_no, workspace, resource, request_path FROM crawl_elements WHERE problem IS NOT NULL
