-- uses: first_pages, tree_entries, homes
SELECT h.workspace, home AS file_path,
       EXISTS (SELECT 1 FROM first_pages AS p
               WHERE p.workspace = h.workspace AND p.request_path = h.home) AS captured,
       count(*) FILTER (file_type != 'DIRECTORY') AS files,
       count(*) FILTER (file_type = 'DIRECTORY') AS directories
FROM homes AS h LEFT JOIN tree_entries AS e ON e.workspace = h.workspace AND e.request_path = home
GROUP BY h.workspace, home
