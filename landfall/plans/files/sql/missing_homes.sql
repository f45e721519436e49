-- uses: moves, homes, list_files, normalize_users
WITH sized AS (SELECT workspace, file_path, max(coalesce(size, 0)) AS size FROM list_files
               GROUP BY ALL)
SELECT migration_id, h.home AS home_path, count(f.file_path) AS files,
       CAST(coalesce(sum(f.size), 0) AS BIGINT) AS total_bytes,
       EXISTS (SELECT 1 FROM normalize_users AS u
               WHERE u.workspace = target AND u.userName = h.owner) AS owner_in_target
FROM moves JOIN homes AS h ON h.workspace = source
ANTI JOIN homes AS t ON t.workspace = target AND t.home = h.home
LEFT JOIN sized AS f ON f.workspace = source AND f.file_path ^@ (h.home || '/')
GROUP BY migration_id, target, h.home, h.owner
