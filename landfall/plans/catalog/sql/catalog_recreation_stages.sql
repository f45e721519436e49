-- The catalog plan without its statements.
-- uses: moves, lasting_tables, table_types
WITH RECURSIVE named AS (
    SELECT *, "database" || '.' || "table" AS name
    FROM lasting_tables JOIN table_types USING (table_id)
    QUALIFY table_id = max(table_id) OVER (PARTITION BY workspace, "catalog", "database", "table")
), missing AS (
    SELECT migration_id, target, s.*,
           CASE WHEN view_text IS NOT NULL THEN 'VIEW'
                WHEN provider IS NULL OR location IS NULL THEN 'MANUAL'
                WHEN table_type = 'EXTERNAL' THEN 'REGISTER'
                WHEN provider = 'delta' THEN 'CLONE' ELSE 'COPY' END AS action
    FROM moves JOIN named AS s ON s.workspace = source
    ANTI JOIN named AS t ON t.workspace = target AND t."catalog" = s."catalog"
                        AND t."database" = s."database" AND t."table" = s."table"
), awaits AS (
    SELECT v.migration_id, v.table_id, m.table_id AS awaited
    FROM (SELECT *, unnest(regexp_extract_all(view_text, '(?i)\b(?:FROM|JOIN)\s+(\w+\.\w+)', 1))
                        AS mention FROM missing) AS v
    ANTI JOIN named AS t ON t.workspace = v.target AND t."catalog" = v."catalog"
                        AND t.name = mention
    LEFT JOIN missing AS m ON m.migration_id = v.migration_id AND m."catalog" = v."catalog"
                          AND m.name = mention
), walk AS (
    SELECT migration_id, table_id, table_id AS reached, 0 AS steps FROM missing
    UNION
    SELECT w.migration_id, w.table_id, awaited, steps + 1
    FROM walk AS w JOIN awaits AS a ON a.migration_id = w.migration_id AND a.table_id = reached
    WHERE steps <= (SELECT count(*) FROM awaits)
)
SELECT m.migration_id, m.table_id, m.action,
       if(bool_or(coalesce(r.action, 'MANUAL') = 'MANUAL')
          OR max(steps) > (SELECT count(*) FROM awaits), NULL, max(steps)) AS stage
FROM missing AS m JOIN walk AS w USING (migration_id, table_id)
LEFT JOIN missing AS r ON r.migration_id = m.migration_id AND r.table_id = reached
GROUP BY m.migration_id, m.table_id, m.action
