-- uses: exported_commits
SELECT location, max(committed_at) AS last_commit_at, count(DISTINCT version) AS commits,
       CAST(date_trunc('quarter',
                       first(exported_at ORDER BY committed_at DESC, exported_at)
                           AT TIME ZONE 'UTC')
            AS DATE) AS advanced_in
FROM exported_commits GROUP BY location
