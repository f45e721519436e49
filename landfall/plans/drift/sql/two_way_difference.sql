-- uses: moves, records
WITH counts AS (
    SELECT migration_id, resource, name, vals, count(*) FILTER (is_source) AS m,
           count(*) FILTER (NOT is_source) AS n
    FROM (SELECT migration_id, unnest([source, target]) AS workspace,
                 unnest([true, false]) AS is_source
          FROM moves)
    JOIN records USING (workspace) GROUP BY ALL
)
SELECT migration_id, resource, name,
       CASE WHEN sum(n) = 0 THEN 'MISSING' WHEN sum(m) = 0 THEN 'EXTRA'
            WHEN bool_or(m > n) AND bool_or(n > m) THEN 'CHANGED' ELSE 'COPIES' END AS kind,
       CAST(sum(greatest(m - n, 0)) AS BIGINT) AS source_only,
       CAST(sum(greatest(n - m, 0)) AS BIGINT) AS target_only
FROM counts GROUP BY migration_id, resource, name HAVING bool_or(m != n)
