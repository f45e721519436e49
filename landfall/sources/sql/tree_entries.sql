-- The files and directories of the first crawl.
-- uses: records
SELECT workspace, request_path, string_split(name, '/')[-1] AS file_name, name AS file_path,
       vals[2] AS file_type,
       if(json_type(e, 'size') IN ('BIGINT', 'UBIGINT'), TRY_CAST(e ->> 'size' AS BIGINT), NULL)
           AS size
FROM records WHERE resource = 'objects'
