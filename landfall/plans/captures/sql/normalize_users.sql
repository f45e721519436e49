-- uses: records
SELECT workspace, vals[2] AS displayName, name AS userName, CAST(vals[3] AS BOOLEAN) AS active
FROM records WHERE resource = 'users'
