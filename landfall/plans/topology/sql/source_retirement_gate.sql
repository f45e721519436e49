-- uses: moves, migration_lineage, records, keyed_records, tree_entries, sound_listings
-- uses: lasting_tables, table_types
WITH sources AS (SELECT DISTINCT source AS workspace FROM moves),
sole AS (
    SELECT workspace, resource, name FROM records
    EXCEPT SELECT l.workspace, resource, name
           FROM migration_lineage AS l JOIN records AS r ON r.workspace = reached_workspace
), unsound AS (
    (SELECT workspace,
            unnest(['secret_scopes', 'instance_pools', 'clusters', 'jobs', 'groups', 'users']), NULL
     FROM sources
     UNION SELECT workspace, 'objects', unnest(['/Users', '/FileStore/scripts', '/Shared'])
           FROM sources
     UNION SELECT workspace, 'objects', file_path FROM tree_entries WHERE file_type = 'DIRECTORY')
    EXCEPT SELECT workspace, resource, request_path FROM sound_listings WHERE round_no = 0
), dependent AS (
    SELECT DISTINCT s.workspace, t.table_id
    FROM lasting_tables AS s JOIN table_types USING (table_id)
    JOIN lasting_tables AS t ON t.workspace != s.workspace
                            AND (t.location || '/') ^@ (s.location || '/')
    WHERE table_type = 'MANAGED'
), blockers AS (
    SELECT workspace, 'sole' AS kind FROM sole
    UNION ALL SELECT workspace, 'live' FROM keyed_records
              WHERE resource = 'jobs' AND vals[4] IS NOT NULL
                AND (e ->> '$.settings.schedule.pause_status') IS DISTINCT FROM 'PAUSED'
    UNION ALL SELECT workspace, 'dependent' FROM dependent
    UNION ALL SELECT workspace, 'unsound' FROM unsound
)
SELECT workspace, count(*) FILTER (kind = 'sole') AS sole_copies,
       count(*) FILTER (kind = 'live') AS live_jobs,
       count(*) FILTER (kind = 'dependent') AS dependent_tables,
       count(*) FILTER (kind = 'unsound') AS unsound_listings, count(kind) = 0 AS ready
FROM sources LEFT JOIN blockers USING (workspace) GROUP BY workspace
