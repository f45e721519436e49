-- The current pages of each crawl.
-- uses: responses
SELECT * FROM responses
QUALIFY row_number() OVER (PARTITION BY round_no, workspace, resource, request_path, page
                           ORDER BY captured_at DESC, response_id DESC) = 1
