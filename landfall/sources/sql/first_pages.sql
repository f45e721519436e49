-- The current pages of the first crawl.
-- uses: crawl_pages
SELECT * FROM crawl_pages WHERE round_no = 0
