-- uses: moves, tree_entries
WITH one_sided AS (
    SELECT DISTINCT migration_id, is_lost, string_split(f.file_path, '/')[3] AS owner, f.file_name,
           f.file_type, f.file_path
    FROM (SELECT migration_id, unnest([true, false]) AS is_lost, unnest([source, target]) AS here,
                 unnest([target, source]) AS there FROM moves)
    JOIN tree_entries AS f ON f.workspace = here
    ANTI JOIN tree_entries AS o ON o.workspace = there AND o.file_path = f.file_path
    WHERE f.file_type != 'DIRECTORY' AND f.file_name != ''
      AND regexp_matches(f.file_path, '^/Users/[^/]+/')
)
SELECT migration_id, min(file_path) FILTER (is_lost) AS source_path, file_type,
       min(file_path) FILTER (NOT is_lost) AS target_path
FROM one_sided GROUP BY migration_id, owner, file_name, file_type
HAVING count(*) FILTER (is_lost) = 1 AND count(*) = 2
