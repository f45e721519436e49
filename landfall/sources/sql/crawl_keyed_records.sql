-- The last record per crawl, listing and id.
-- uses: crawl_records
SELECT * FROM crawl_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY round_no, workspace, resource, request_path, id
                           ORDER BY page DESC, position DESC) = 1
