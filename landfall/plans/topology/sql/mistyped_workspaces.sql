-- DuckDB's levenshtein counts bytes, which is the same thing for URLs in ASCII.
-- uses: moves, first_pages
WITH captured AS (SELECT DISTINCT workspace FROM first_pages)
SELECT migration_id, side, s.workspace, c.workspace AS likely_workspace,
       CAST(levenshtein(s.workspace, c.workspace) AS INTEGER) AS distance
FROM (SELECT migration_id, unnest(['source', 'target']) AS side,
             unnest([source, target]) AS workspace FROM moves) AS s
LEFT JOIN captured AS c ON levenshtein(s.workspace, c.workspace) <= 3
WHERE s.workspace NOT IN (SELECT workspace FROM captured)
QUALIFY row_number() OVER (PARTITION BY migration_id, side ORDER BY distance, c.workspace) = 1
