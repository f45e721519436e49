-- uses: lasting_tables, exported_commits
SELECT table_id, workspace, max(committed_at) AS last_commit_at,
       max(committed_at) FILTER (changes_data) AS last_change_at,
       CAST(DATE '2025-01-01' - CAST(max(utc_time) FILTER (changes_data) AS DATE) AS INTEGER)
           AS idle_days,
       size_bytes
FROM lasting_tables JOIN exported_commits USING (location)
WHERE provider = 'delta' AND utc_time < TIMESTAMP '2025-01-01'
GROUP BY table_id, workspace, size_bytes
HAVING NOT bool_or(changes_data AND utc_time >= TIMESTAMP '2024-10-03')
