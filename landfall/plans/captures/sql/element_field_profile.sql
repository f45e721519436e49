-- uses: crawl_elements
SELECT resource, member.key AS field,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                        WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                        ELSE lower(member.type) END AS json_type,
       count(*) AS elements, count(DISTINCT workspace) AS workspaces
FROM (SELECT * FROM crawl_elements WHERE round_no = 0 AND json_type(e) = 'OBJECT'),
     json_each(e) AS member
GROUP BY 1, 2, 3
