-- The valid elements of each crawl.
-- uses: crawl_elements
SELECT * EXCLUDE (problem) FROM crawl_elements WHERE problem IS NULL
