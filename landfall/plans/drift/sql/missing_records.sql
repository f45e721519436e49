-- uses: side_inventories
SELECT * EXCLUDE (side) FROM side_inventories WHERE side = 'source'
EXCEPT ALL
SELECT * EXCLUDE (side) FROM side_inventories WHERE side = 'target'
