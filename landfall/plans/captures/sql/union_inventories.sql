-- uses: crawl_records
SELECT round_no, workspace, resource, id AS record_id, name FROM crawl_records
