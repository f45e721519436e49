-- The commits at the distinct locations of each workspace's Delta tables.
-- uses: lasting_tables, exported_commits
SELECT * FROM (SELECT DISTINCT workspace, location FROM lasting_tables WHERE provider = 'delta')
JOIN exported_commits USING (location)
