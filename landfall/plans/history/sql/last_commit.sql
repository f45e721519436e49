-- uses: exported_commits
SELECT location, CAST(utc_time AS VARCHAR) AS last_used_timestamp, version, operation, user_name
FROM exported_commits
QUALIFY row_number() OVER (PARTITION BY location ORDER BY committed_at DESC, version DESC) = 1
