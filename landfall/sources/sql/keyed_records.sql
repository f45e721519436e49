-- The keyed records of the first crawl.
-- uses: crawl_keyed_records
SELECT * FROM crawl_keyed_records WHERE round_no = 0
