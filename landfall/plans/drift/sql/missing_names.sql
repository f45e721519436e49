-- uses: moves, records
SELECT migration_id, s.resource, s.name, s.id AS source_id
FROM moves JOIN records AS s ON s.workspace = source
ANTI JOIN records AS t ON t.workspace = target AND t.resource = s.resource AND t.name = s.name
