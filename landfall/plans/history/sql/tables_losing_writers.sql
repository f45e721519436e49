-- uses: moves, lasting_tables, exported_commits, lost_jobs
SELECT m.migration_id, table_id, count(DISTINCT j.job_id) AS lost_jobs,
       count(j.job_id) AS lost_commits, count(*) AS recent_commits
FROM moves AS m JOIN lasting_tables ON workspace = source AND provider = 'delta'
JOIN exported_commits AS c USING (location)
LEFT JOIN lost_jobs AS j ON j.migration_id = m.migration_id AND j.job_id = c.job_id
WHERE committed_at >= m.cutover_at - INTERVAL 2160 HOURS AND committed_at < m.cutover_at
GROUP BY ALL HAVING count(j.job_id) > 0
