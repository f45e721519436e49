-- uses: two_way_difference
WITH names AS (SELECT *, lower(nfc_normalize(trim(name, ' '))) AS folded FROM two_way_difference)
SELECT migration_id, resource, s.name AS source_name, min(t.name) AS target_name,
       count(*) AS candidates
FROM names AS s JOIN names AS t USING (migration_id, resource, folded)
WHERE s.kind = 'MISSING' AND t.kind = 'EXTRA' GROUP BY ALL
