-- uses: moves, lasting_tables, workspace_commits
SELECT migration_id, c.location, version, committed_at, user_name, job_id
FROM moves JOIN workspace_commits AS c ON c.workspace = source
ANTI JOIN lasting_tables AS t ON t.workspace = target AND t.location = c.location
WHERE committed_at > cutover_at AND changes_data
