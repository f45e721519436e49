-- uses: list_tables
SELECT *, (SELECT max(committed_at) FROM table_history AS h
           WHERE h.location = t.location AND t.provider = 'delta') AS last_commit_at
FROM list_tables AS t
