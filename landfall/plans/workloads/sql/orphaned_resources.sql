-- uses: keyed_records, homes, normalize_users
WITH owned AS (
    SELECT workspace, resource[:-2] AS kind, id AS item, e ->> 'creator_user_name' AS owner
    FROM keyed_records WHERE resource IN ('jobs', 'clusters')
    UNION ALL SELECT workspace, 'home', home, owner FROM homes
)
SELECT o.workspace, kind, item, owner,
       CASE WHEN owner IS NULL THEN 'NO_OWNER' WHEN count(active) > 0 THEN 'INACTIVE_USER'
            ELSE 'UNKNOWN_USER' END AS reason
FROM owned AS o LEFT JOIN normalize_users AS u ON u.workspace = o.workspace AND u.userName = owner
GROUP BY o.workspace, kind, item, owner HAVING count(*) FILTER (active) = 0
