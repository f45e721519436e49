-- uses: tree_entries
SELECT workspace, request_path, file_path, file_type, size FROM tree_entries
WHERE file_type != 'DIRECTORY'
