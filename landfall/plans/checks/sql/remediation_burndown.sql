-- uses: moves, responses, crawl_records, sound_listings
WITH grid AS (
    SELECT *, unnest((SELECT list_distinct([0] || coalesce(list(round_no), [])) FROM responses))
                  AS round_no
    FROM (SELECT migration_id, source, target,
                 unnest(['secret_scopes', 'instance_pools', 'clusters', 'jobs', 'groups', 'users'])
                     AS resource
          FROM moves)
), sides AS (
    SELECT g.*, (SELECT coalesce(max(s.round_no), 0) FROM sound_listings AS s
                 WHERE s.workspace = g.workspace AND s.resource = g.resource
                   AND s.round_no <= g.round_no) AS in_force
    FROM (SELECT *, unnest([source, target]) AS workspace, unnest([true, false]) AS is_source
          FROM grid) AS g
), missing AS (
    SELECT migration_id, resource, round_no, vals,
           if(resource = 'groups', if(n = 0, m, 0), greatest(m - n, 0)) AS missing
    FROM (SELECT migration_id, s.resource, s.round_no, vals,
                 count(*) FILTER (is_source) AS m, count(*) FILTER (NOT is_source) AS n
          FROM sides AS s JOIN crawl_records AS r
            ON r.workspace = s.workspace AND r.resource = s.resource AND r.round_no = s.in_force
          GROUP BY ALL)
), steps AS (
    SELECT g.migration_id, g.resource, g.round_no, vals,
           coalesce(sum(missing) FILTER (m.round_no = g.round_no), 0) AS now,
           coalesce(sum(missing) FILTER (m.round_no = g.previous), 0) AS earlier
    FROM (SELECT *, lag(round_no) OVER (PARTITION BY migration_id, resource ORDER BY round_no)
                        AS previous FROM grid) AS g
    LEFT JOIN missing AS m USING (migration_id, resource)
    GROUP BY ALL
)
SELECT migration_id, resource, round_no, CAST(sum(now) AS BIGINT) AS missing_count,
       CAST(sum(greatest(earlier - now, 0)) AS BIGINT) AS resolved,
       CAST(sum(greatest(now - earlier, 0)) AS BIGINT) AS introduced
FROM steps GROUP BY ALL
