-- The exact answer that the quick screen approximates.
-- uses: moves, tree_entries
SELECT migration_id, file_path, file_type FROM moves JOIN tree_entries ON workspace = source
EXCEPT
SELECT migration_id, file_path, file_type FROM moves JOIN tree_entries ON workspace = target
