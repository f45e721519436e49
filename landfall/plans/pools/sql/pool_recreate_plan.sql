-- uses: moves, pool_configs
SELECT migration_id, target AS target_workspace, pool_name, config_json
FROM moves JOIN pool_configs ON workspace = source
