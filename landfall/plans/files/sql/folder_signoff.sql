-- uses: moves, first_pages, tree_entries, sound_listings
WITH pairs AS (SELECT DISTINCT workspace, file_path, file_type FROM tree_entries),
folders AS (
    SELECT source AS workspace, unnest(['/Users', '/FileStore/scripts', '/Shared']) AS folder
    FROM moves
    UNION SELECT workspace, request_path FROM first_pages WHERE request_path IS NOT NULL
    UNION SELECT workspace, file_path FROM pairs WHERE file_type = 'DIRECTORY'
), unsound AS (
    SELECT * FROM folders
    EXCEPT SELECT workspace, request_path FROM sound_listings WHERE round_no = 0
), lost AS (
    SELECT migration_id, file_path, file_type FROM moves JOIN pairs ON workspace = source
    EXCEPT SELECT migration_id, file_path, file_type FROM moves JOIN pairs ON workspace = target
), counted AS (
    SELECT m.migration_id, f.folder,
           (SELECT count(*) FROM pairs AS p
            WHERE p.workspace = f.workspace AND p.file_path ^@ (f.folder || '/')) AS entries,
           (SELECT count(*) FROM lost AS l
            WHERE l.migration_id = m.migration_id AND l.file_path ^@ (f.folder || '/'))
               AS missing_entries,
           (SELECT count(*) FROM unsound AS u
            WHERE u.workspace = f.workspace AND (u.folder || '/') ^@ (f.folder || '/'))
               AS unsound_folders
    FROM moves AS m JOIN folders AS f ON f.workspace = m.source
)
SELECT *, CASE WHEN missing_entries > 0 THEN 'MISMATCH'
               WHEN unsound_folders > 0 THEN 'UNPROVEN'
               ELSE 'PASSED' END AS outcome
FROM counted
