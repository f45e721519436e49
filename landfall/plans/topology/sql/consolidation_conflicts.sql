-- uses: moves, records
SELECT target AS target_workspace, resource, name, count(DISTINCT source) AS sources,
       count(DISTINCT vals) AS variants, count(DISTINCT vals) > 1 AS conflict
FROM moves JOIN records ON workspace = source WHERE resource != 'objects'
GROUP BY ALL HAVING count(DISTINCT source) > 1
