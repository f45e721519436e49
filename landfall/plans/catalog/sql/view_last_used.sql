-- uses: lasting_tables, dated_tables
WITH RECURSIVE mentions AS (
    SELECT v.table_id AS view_id, t.table_id AS mentioned_id
    FROM (SELECT *, unnest(regexp_extract_all(view_text, '(?i)\b(?:from|join)\s+(\w+\.\w+)', 1))
                        AS name FROM lasting_tables) AS v
    LEFT JOIN lasting_tables AS t ON t.workspace = v.workspace AND t."catalog" = v."catalog"
                                 AND t."database" || '.' || t."table" = v.name
), reached AS (
    SELECT table_id AS root_id, table_id FROM lasting_tables WHERE view_text IS NOT NULL
    UNION SELECT root_id, mentioned_id FROM reached JOIN mentions ON view_id = table_id
)
SELECT root_id AS table_id, count(t.table_id) FILTER (t.view_text IS NULL) AS base_tables,
       max(d.last_commit_at) AS last_commit_at, bool_or(r.table_id IS NULL) AS broken
FROM reached AS r
LEFT JOIN lasting_tables AS t ON t.table_id = r.table_id
LEFT JOIN dated_tables AS d ON d.table_id = r.table_id
GROUP BY root_id
