-- uses: moves, tree_entries, reached_directories
WITH visible AS (
    SELECT e.*, depth FROM tree_entries AS e
    JOIN reached_directories AS d ON d.workspace = e.workspace AND d.directory = e.request_path
)
SELECT migration_id, s.file_path, s.file_type, min(s.depth) + 1 AS depth,
       count(d.directory) > 0 AS topmost
FROM moves JOIN visible AS s ON s.workspace = source
ANTI JOIN visible AS t
  ON t.workspace = target AND t.file_path = s.file_path AND t.file_type = s.file_type
LEFT JOIN reached_directories AS d ON d.workspace = target AND d.directory = s.request_path
GROUP BY ALL
