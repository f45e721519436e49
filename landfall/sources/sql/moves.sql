-- The migrations, with canonical workspaces.
SELECT migration_id,
       if(ends_with(source_workspace, '/'), source_workspace, source_workspace || '/') AS source,
       if(ends_with(target_workspace, '/'), target_workspace, target_workspace || '/') AS target,
       wave, cutover_at
FROM migrations
