-- The directories that each workspace's roots lead to, with the listings opened on the way.
-- uses: moves, first_pages, tree_entries
WITH RECURSIVE walk (workspace, directory, depth) USING KEY (workspace, directory) AS (
    SELECT workspace, unnest(['/Users', '/FileStore/scripts', '/Shared']), 0
    FROM (SELECT workspace FROM first_pages UNION SELECT target FROM moves)
    UNION ALL
    SELECT w.workspace, e.file_path, w.depth + 1
    FROM walk AS w JOIN tree_entries AS e
      ON e.workspace = w.workspace AND e.request_path = w.directory
    ANTI JOIN recurring.walk AS seen
      ON seen.workspace = w.workspace AND seen.directory = e.file_path
    WHERE e.file_type = 'DIRECTORY'
)
SELECT * FROM walk
