-- uses: moves, check_verdicts
WITH totals AS (
    SELECT ['detail', 'wave', 'check', 'fleet'][grouping(wave, check_name) + 1] AS level,
           wave, check_name, count(DISTINCT migration_id) AS migrations,
           count(DISTINCT migration_id) - count(DISTINCT migration_id) FILTER (NOT matches)
               AS passed,
           CAST(coalesce(sum(source_count), 0) AS BIGINT) AS source_count,
           CAST(coalesce(sum(missing_count), 0) AS BIGINT) AS missing_count
    FROM check_verdicts JOIN (SELECT migration_id, coalesce(wave, 'none') AS wave FROM moves)
    USING (migration_id)
    GROUP BY CUBE (wave, check_name)
)
SELECT * REPLACE (coalesce(wave, 'ALL') AS wave, coalesce(check_name, 'ALL') AS check_name),
       1 - missing_count / nullif(source_count, 0) AS completeness
FROM totals
