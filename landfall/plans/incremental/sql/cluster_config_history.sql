-- Each sighting of a cluster, and each sound listing without it, is an observation. A version
-- lasts from one change between observations to the next.
-- uses: crawl_keyed_records, sound_listings
WITH seen AS (SELECT workspace, id, round_no, vals FROM crawl_keyed_records
              WHERE resource = 'clusters'),
observations AS (
    SELECT * FROM (
        SELECT workspace, id, round_no FROM seen
        UNION SELECT workspace, id, s.round_no FROM seen JOIN sound_listings AS s USING (workspace)
              WHERE s.resource = 'clusters'
    ) LEFT JOIN seen USING (workspace, id, round_no)
), changes AS (
    SELECT * FROM observations
    QUALIFY vals IS DISTINCT FROM lag(vals) OVER (PARTITION BY workspace, id ORDER BY round_no)
)
SELECT workspace, id AS cluster_id, round_no AS from_round,
       lead(round_no) OVER (PARTITION BY workspace, id ORDER BY round_no) AS to_round,
       vals[1] AS cluster_name, vals[2] AS dbr_version, CAST(vals[3] AS BIGINT) AS first_on_demand,
       vals[4] AS availability, CAST(vals[5] AS BIGINT) AS autotermination_minutes,
       vals[6] AS instance_type
FROM changes QUALIFY vals IS NOT NULL
