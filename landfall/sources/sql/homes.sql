-- Each workspace's distinct home directories.
-- uses: tree_entries
SELECT DISTINCT workspace, file_path AS home, file_name AS owner
FROM tree_entries WHERE request_path = '/Users' AND file_type = 'DIRECTORY'
