-- uses: moves, tree_entries
WITH pages AS (
    SELECT if(ends_with(workspace, '/'), workspace, workspace || '/') AS url, request_path, page,
           if(status < 400 AND json_valid(body), body, 'null') AS document,
           coalesce(json_type(document, '$.objects'), 'NULL') AS envelope,
           status IS NOT DISTINCT FROM 404
               OR (json_type(document) = 'OBJECT' AND envelope IN ('NULL', 'ARRAY')) AS good,
           if(envelope = 'ARRAY', json_extract(document, '$.objects[*]'), []) AS entries
    FROM folder_relistings WHERE resource = 'objects'
    QUALIFY row_number() OVER (PARTITION BY url, request_path, page
                               ORDER BY captured_at DESC, response_id DESC) = 1
), sound AS (
    SELECT url, request_path, flatten(list(entries)) AS elements FROM pages GROUP BY ALL
    HAVING bool_and(good) AND min(page) = 0 AND count(*) = max(page) + 1
       AND len([e FOR e IN elements IF ((e ->> 'path') || (e ->> 'object_type')) IS NULL]) = 0
), files AS (
    SELECT workspace, file_path, file_type, size FROM tree_entries AS t
    ANTI JOIN sound AS s
      ON s.url = t.workspace AND s.request_path IS NOT DISTINCT FROM t.request_path
    UNION ALL
    SELECT url, e ->> 'path', e ->> 'object_type',
           if(json_type(e, 'size') IN ('BIGINT', 'UBIGINT'), TRY_CAST(e ->> 'size' AS BIGINT), NULL)
    FROM (SELECT url, unnest(elements) AS e FROM sound)
), sizes AS (
    SELECT workspace, file_path, file_type, max(size) AS size
    FROM files WHERE file_type != 'DIRECTORY' GROUP BY ALL
)
SELECT migration_id, s.file_path, s.file_type, s.size AS source_size, t.size AS target_size
FROM moves JOIN sizes AS s ON s.workspace = source
JOIN sizes AS t ON t.workspace = target AND t.file_path = s.file_path AND t.file_type = s.file_type
WHERE s.size != t.size
