-- The audited tables with the provider and location from their description, and the last commit.
-- uses: lasting_tables
WITH details AS (
    SELECT table_id,
           first(data_type ORDER BY line_no) FILTER (col_name = 'Provider') AS provider,
           first(data_type ORDER BY line_no) FILTER (col_name = 'Location') AS location
    FROM table_descriptions AS d
    WHERE line_no > (SELECT min(line_no) FROM table_descriptions AS h
                     WHERE h.table_id = d.table_id AND h.col_name = '# Detailed Table Information')
    GROUP BY ALL
)
SELECT table_id, workspace, "database", "table", d.provider,
       (SELECT max(committed_at) FROM table_history AS h
        WHERE h.location = d.location) AS last_commit_at
FROM lasting_tables LEFT JOIN details AS d USING (table_id) WHERE "catalog" = 'hive_metastore'
