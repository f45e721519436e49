-- uses: catalog_entries
SELECT table_id, workspace, "catalog", "database", "table",
       "database" || '.' || "table" AS full_name,
       is_temporary, provider, location, provider = 'delta' AS delta_format
FROM catalog_entries
