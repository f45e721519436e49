-- uses: tree_entries
SELECT workspace, request_path, file_path, file_type FROM tree_entries
WHERE request_path IN ('/Users', '/FileStore/scripts', '/Shared')
