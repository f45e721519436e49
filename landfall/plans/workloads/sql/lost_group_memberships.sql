-- uses: moves, keyed_records
WITH RECURSIVE principals AS (
    SELECT workspace, if(resource = 'users', 'User', 'Group') AS kind, id, name, e
    FROM keyed_records WHERE resource IN ('groups', 'users')
), members AS (
    SELECT workspace, id AS group_id, member ->> 'type' AS kind, member ->> 'value' AS member_id
    FROM (SELECT *, unnest(json_extract(e, '$.members[*]')) AS member FROM principals
          WHERE kind = 'Group')
), walk (workspace, group_name, kind, id, links) USING KEY (workspace, group_name, kind, id) AS (
    SELECT workspace, name, kind, id, 0 FROM principals WHERE kind = 'Group'
    UNION ALL
    SELECT w.workspace, w.group_name, m.kind, m.member_id, w.links + 1
    FROM walk AS w JOIN members AS m ON m.workspace = w.workspace AND m.group_id = w.id
    ANTI JOIN recurring.walk AS seen
      ON seen.workspace = w.workspace AND seen.group_name = w.group_name
                                    AND seen.kind = m.kind AND seen.id = m.member_id
    WHERE w.kind = 'Group' AND m.kind IS NOT NULL AND m.member_id IS NOT NULL
), belonging AS (
    SELECT workspace, group_name, name AS user_name, min(links) AS links
    FROM walk JOIN principals USING (workspace, kind, id) WHERE kind = 'User' GROUP BY ALL
)
SELECT migration_id, s.group_name, s.user_name, s.links,
       CASE WHEN NOT EXISTS (SELECT 1 FROM principals AS p WHERE p.workspace = target
                             AND p.kind = 'Group' AND p.name = s.group_name) THEN 'NO_GROUP'
            WHEN NOT EXISTS (SELECT 1 FROM principals AS p WHERE p.workspace = target
                             AND p.kind = 'User' AND p.name = s.user_name) THEN 'NO_USER'
            ELSE 'NO_LINK' END AS cause
FROM moves JOIN belonging AS s ON s.workspace = source
ANTI JOIN belonging AS t
  ON t.workspace = target AND t.group_name = s.group_name AND t.user_name = s.user_name
