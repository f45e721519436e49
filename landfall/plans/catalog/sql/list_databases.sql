-- uses: lasting_tables
SELECT workspace, "database", count(*) AS "tables",
       count(*) FILTER (provider = 'delta') AS delta_tables,
       count(*) FILTER (provider != 'delta') AS other_tables,
       count(*) FILTER (provider IS NULL) AS no_provider
FROM lasting_tables WHERE "catalog" = 'hive_metastore' GROUP BY ALL
