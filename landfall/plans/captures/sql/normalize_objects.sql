-- uses: tree_entries
SELECT workspace, file_name, file_path, file_type, request_path FROM tree_entries
