-- uses: keyed_records
SELECT workspace, resource, name, count(*) AS copies, count(DISTINCT vals) AS variants,
       min(id) AS keep_id
FROM keyed_records WHERE resource NOT IN ('secret_scopes', 'objects')
GROUP BY ALL HAVING count(*) > 1
