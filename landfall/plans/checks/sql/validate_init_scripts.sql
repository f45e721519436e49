-- uses: moves, tree_entries
WITH scripts AS (SELECT * FROM tree_entries WHERE request_path = '/FileStore/scripts')
SELECT migration_id, file_name, file_path, file_type FROM moves JOIN scripts ON workspace = source
EXCEPT ALL
SELECT migration_id, file_name, file_path, file_type FROM moves JOIN scripts ON workspace = target
