-- uses: missing_records, validate_groups, validate_init_scripts, validate_home_files
SELECT *, count(*) AS missing_count
FROM (
    SELECT migration_id, resource AS check_name, name, settings_json
    FROM missing_records WHERE resource NOT IN ('groups', 'objects')
    UNION ALL
    SELECT migration_id, 'groups', missing_group, '{}' FROM validate_groups
    UNION ALL
    SELECT migration_id, check_name, file_path, CAST(json_object('file_type', file_type) AS VARCHAR)
    FROM (SELECT *, 'init_scripts' AS check_name FROM validate_init_scripts
          UNION ALL SELECT *, 'home_files' FROM validate_home_files)
)
GROUP BY ALL
