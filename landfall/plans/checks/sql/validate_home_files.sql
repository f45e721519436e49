-- uses: moves, home_files
SELECT migration_id, file_name, file_path, file_type
FROM moves JOIN home_files ON workspace = source
EXCEPT ALL
SELECT migration_id, file_name, file_path, file_type
FROM moves JOIN home_files ON workspace = target
