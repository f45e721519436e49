-- The keyed records whose name occurs once on each side of a migration.
-- uses: moves, keyed_records
WITH lone AS (
    SELECT * FROM keyed_records WHERE resource != 'objects'
    QUALIFY count(*) OVER (PARTITION BY workspace, resource, name) = 1
)
SELECT migration_id, source, target, s.resource, s.name, s.id AS source_id, t.id AS target_id,
       s.vals AS source_values, t.vals AS target_values
FROM moves JOIN lone AS s ON s.workspace = source
JOIN lone AS t ON t.workspace = target AND t.resource = s.resource AND t.name = s.name
