-- uses: moves, migration_lineage, check_order, records, home_files
WITH held AS (
    SELECT *, count(*) AS copies
    FROM (SELECT workspace, resource AS check_name, vals FROM records
          UNION ALL SELECT workspace, 'init_scripts', vals FROM records
                    WHERE request_path = '/FileStore/scripts'
          UNION ALL SELECT workspace, 'home_files', [file_path, file_type] FROM home_files)
    GROUP BY ALL
), reach AS (
    SELECT workspace, reached_workspace, hops FROM migration_lineage
    UNION SELECT source, source, 0 FROM moves
), last_targets AS (
    SELECT workspace, target AS reached_workspace
    FROM reach JOIN moves ON source = reach.reached_workspace
    WHERE workspace NOT IN (SELECT workspace FROM migration_lineage WHERE is_final)
    QUALIFY row_number() OVER (PARTITION BY workspace
                               ORDER BY cutover_at DESC NULLS LAST, migration_id DESC) = 1
), ends AS (
    SELECT workspace, reached_workspace, hops FROM migration_lineage WHERE is_final
    UNION ALL SELECT * FROM last_targets JOIN reach USING (workspace, reached_workspace)
), compared AS (
    SELECT c.*, coalesce(s.copies, 0) AS m, coalesce(t.copies, 0) AS n
    FROM (SELECT *, unnest((SELECT list(check_name) FROM check_order)) AS check_name
          FROM ends) AS c
    LEFT JOIN held AS s ON s.workspace = c.workspace AND s.check_name = c.check_name
    LEFT JOIN held AS t ON t.workspace = c.reached_workspace AND t.check_name = c.check_name
                       AND t.vals IS NOT DISTINCT FROM s.vals
)
SELECT workspace AS source_workspace, reached_workspace AS final_workspace, hops, check_name,
       CAST(sum(m) AS BIGINT) AS source_count,
       CAST(sum(if(check_name = 'groups' AND n > 0, 0, greatest(m - n, 0))) AS BIGINT)
           AS missing_count,
       missing_count = 0 AS matches
FROM compared GROUP BY workspace, reached_workspace, hops, check_name
