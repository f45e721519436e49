-- uses: moves, pool_configs
SELECT * FROM pool_configs WHERE workspace IN (SELECT source FROM moves)
