WITH files AS (
    SELECT DISTINCT file_path[:-38] AS location, TRY_CAST(file_path[-25:-6] AS BIGINT) AS version,
           modified_at,
           [line -> 'commitInfo'
            FOR line IN [text FOR text IN string_split(content, chr(10)) IF json_valid(text)]
            IF json_type(line, 'commitInfo') = 'OBJECT'][1] AS info
    FROM commit_logs WHERE regexp_matches(file_path, '/_delta_log/\d{20}\.json$')
)
SELECT location, version, coalesce(stated, modified_at) AS committed_at,
       if(stated IS NULL, 'file', 'commit') AS time_source,
       info ->> 'operation' AS operation, info ->> 'userName' AS user_name
FROM (SELECT *, if(json_type(info, 'timestamp') IN ('BIGINT', 'UBIGINT'),
                   epoch_ms(TRY_CAST(info ->> 'timestamp' AS BIGINT)) AT TIME ZONE 'UTC', NULL)
                       AS stated
      FROM files WHERE version IS NOT NULL)
