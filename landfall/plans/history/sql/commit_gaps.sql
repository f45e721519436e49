-- The exact seconds between neighbouring commits, for each workspace that uses the location.
-- uses: workspace_commits
SELECT workspace,
       (epoch_us(committed_at)
        - epoch_us(lag(committed_at) OVER (PARTITION BY workspace, location ORDER BY committed_at)))
       / 1e6 AS seconds
FROM workspace_commits QUALIFY seconds IS NOT NULL
