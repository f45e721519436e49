-- The persistent tables, views included.
-- uses: catalog_entries
SELECT * EXCLUDE (is_temporary) FROM catalog_entries WHERE NOT is_temporary
