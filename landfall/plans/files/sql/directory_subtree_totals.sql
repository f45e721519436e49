-- uses: first_pages, tree_entries, list_files, reached_directories, sound_listings
WITH RECURSIVE subtree AS (
    SELECT workspace, directory, directory AS request_path FROM reached_directories
    WHERE workspace IN (SELECT workspace FROM first_pages WHERE resource = 'objects')
    UNION
    SELECT workspace, directory, file_path
    FROM subtree JOIN tree_entries USING (workspace, request_path)
    WHERE file_type = 'DIRECTORY'
), contents AS (
    SELECT workspace, directory, count(*) AS files, sum(size) AS total_bytes
    FROM (SELECT workspace, directory, file_path, max(coalesce(size, 0)) AS size
          FROM subtree JOIN list_files USING (workspace, request_path) GROUP BY ALL)
    GROUP BY ALL
), shapes AS (
    SELECT workspace, directory, count(*) - 1 AS subdirectories,
           count(resource) = count(*) AS complete
    FROM subtree LEFT JOIN (SELECT * FROM sound_listings WHERE round_no = 0)
    USING (workspace, request_path) GROUP BY ALL
)
SELECT workspace, directory, coalesce(files, 0) AS files,
       CAST(coalesce(total_bytes, 0) AS BIGINT) AS total_bytes, subdirectories, complete
FROM shapes LEFT JOIN contents USING (workspace, directory)
