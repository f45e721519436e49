-- uses: exported_commits, scan_commit_logs
SELECT location, version, coalesce(h.committed_at, l.committed_at) AS committed_at,
       coalesce(h.operation, l.operation) AS operation,
       coalesce(h.user_name, l.user_name) AS user_name,
       CASE WHEN l.committed_at IS NULL THEN 'HISTORY' WHEN h.committed_at IS NULL THEN 'LOG'
            ELSE 'BOTH' END AS origin
FROM exported_commits AS h FULL JOIN scan_commit_logs AS l USING (location, version)
