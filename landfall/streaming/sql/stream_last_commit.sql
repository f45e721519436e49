-- uses: scan_commit_logs
SELECT location, committed_at AS last_commit_at, version FROM scan_commit_logs
QUALIFY row_number() OVER (PARTITION BY location ORDER BY committed_at DESC, version DESC) = 1
