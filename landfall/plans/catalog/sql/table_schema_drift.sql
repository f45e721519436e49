-- uses: table_pairs
WITH typed AS (
    SELECT table_id AS id, lower(col_name) AS column_name, first(data_type ORDER BY line_no) AS kind
    FROM table_descriptions AS d
    WHERE NOT EXISTS (SELECT 1 FROM table_descriptions AS h
                      WHERE h.table_id = d.table_id AND h.line_no <= d.line_no
                        AND (h.col_name = '' OR h.col_name ^@ '#'))
    GROUP BY ALL
), pairs AS (
    SELECT * FROM table_pairs
    WHERE table_id IN (SELECT id FROM typed) AND target_id IN (SELECT id FROM typed)
)
SELECT migration_id, table_id, column_name,
       CASE WHEN t.kind IS NULL THEN 'REMOVED' WHEN s.kind IS NULL THEN 'ADDED'
            ELSE 'RETYPED' END AS change,
       s.kind AS source_type, t.kind AS target_type
FROM (SELECT * FROM pairs JOIN typed ON id = table_id) AS s
FULL JOIN (SELECT * FROM pairs JOIN typed ON id = target_id) AS t
USING (migration_id, table_id, column_name)
WHERE s.kind IS DISTINCT FROM t.kind
