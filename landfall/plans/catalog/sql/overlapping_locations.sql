-- uses: lasting_tables
SELECT * FROM (
    SELECT table_id, location, count(*) OVER (PARTITION BY location) - 1 AS sharing_tables,
           (SELECT arg_max(o.location, length(o.location)) FROM lasting_tables AS o
            WHERE t.location ^@ (o.location || '/')) AS enclosing_location
    FROM lasting_tables AS t WHERE location IS NOT NULL
) WHERE sharing_tables > 0 OR enclosing_location IS NOT NULL
