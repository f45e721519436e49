-- DuckDB's levenshtein counts bytes, so the characters of each pair are first numbered in ASCII.
-- uses: two_way_difference
WITH pairs AS (
    SELECT migration_id, s.name AS source_name, t.name AS target_name,
           list_distinct(string_split(s.name || t.name, '')) AS alphabet
    FROM two_way_difference AS s JOIN two_way_difference AS t USING (migration_id, resource)
    WHERE resource = 'jobs' AND s.kind = 'MISSING' AND t.kind = 'EXTRA'
), measured AS (
    SELECT migration_id, source_name, target_name,
           CAST(levenshtein(
               array_to_string([chr(list_position(alphabet, c))
                                FOR c IN string_split(source_name, '') IF c != ''], ''),
               array_to_string([chr(list_position(alphabet, c))
                                FOR c IN string_split(target_name, '') IF c != ''], ''))
               AS INTEGER) AS distance
    FROM pairs
)
SELECT * FROM measured WHERE distance <= 3
QUALIFY row_number() OVER (PARTITION BY migration_id, source_name
                           ORDER BY distance, target_name) = 1
