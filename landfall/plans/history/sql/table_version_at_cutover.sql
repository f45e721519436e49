-- uses: moves, lasting_tables, exported_commits
SELECT migration_id, table_id,
       last(c.version ORDER BY c.committed_at, c.version) FILTER (c.committed_at <= cutover_at)
           AS version,
       max(c.committed_at) FILTER (c.committed_at <= cutover_at) AS committed_at,
       count(*) FILTER (c.committed_at > cutover_at) AS later_commits
FROM moves JOIN lasting_tables ON workspace = source AND provider = 'delta'
LEFT JOIN exported_commits AS c USING (location)
WHERE cutover_at IS NOT NULL GROUP BY migration_id, table_id
