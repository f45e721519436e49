-- uses: table_pairs, lasting_tables, exported_commits
WITH copies AS (
    SELECT migration_id, p.table_id, target_id AS target_table_id, s.location,
           (SELECT max(committed_at) FROM exported_commits AS c
            WHERE c.location = t.location AND changes_data) AS copy_changed_at
    FROM table_pairs AS p
    JOIN lasting_tables AS s ON s.table_id = p.table_id AND s.provider = 'delta'
    JOIN lasting_tables AS t ON t.table_id = p.target_id AND t.provider = 'delta'
    WHERE s.location != t.location
)
SELECT migration_id, table_id, target_table_id, copy_changed_at, count(*) AS commits_behind,
       CAST(sum(num_rows) AS BIGINT) AS rows_behind
FROM copies JOIN exported_commits USING (location)
WHERE changes_data AND (copy_changed_at IS NULL OR committed_at > copy_changed_at)
GROUP BY ALL
