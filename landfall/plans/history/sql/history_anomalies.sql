-- uses: exported_commits
SELECT location, version, previous_version, version - previous_version - 1 AS missing_versions,
       greatest(epoch_us(previous_time) - epoch_us(committed_at), 0) // 1000 AS backwards_ms
FROM (SELECT *, lag(version) OVER in_order AS previous_version,
             lag(committed_at) OVER in_order AS previous_time
      FROM exported_commits WINDOW in_order AS (PARTITION BY location ORDER BY version))
WHERE version > previous_version + 1 OR committed_at < previous_time
