-- The records of the first crawl.
-- uses: crawl_records
SELECT * FROM crawl_records WHERE round_no = 0
