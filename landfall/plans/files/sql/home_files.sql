-- uses: tree_entries, homes
SELECT workspace, home, file_name, file_path, file_type
FROM homes JOIN (SELECT *, request_path AS home FROM tree_entries) USING (workspace, home)
WHERE file_type != 'DIRECTORY'
