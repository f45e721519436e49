-- uses: configured_pools
SELECT workspace, name AS pool_name, name || '.json' AS file_name, config_json FROM configured_pools
