-- Each catalog entry once, with the properties in its text.
SELECT table_id, if(ends_with(workspace, '/'), workspace, workspace || '/') AS workspace,
       catalog_name AS "catalog", database_name AS "database", table_name AS "table", is_temporary,
       nullif([line[11:] FOR line IN lines IF line ^@ 'Provider: '][1], '') AS provider,
       nullif([line[11:] FOR line IN lines IF line ^@ 'Location: '][1], '') AS location,
       nullif([line[12:] FOR line IN lines IF line ^@ 'View Text: '][1], '') AS view_text,
       TRY_CAST(regexp_extract([line[13:] FOR line IN lines IF line ^@ 'Statistics: '][1], '^\d+')
                AS BIGINT) AS size_bytes
FROM (SELECT DISTINCT *, string_split(information, chr(10)) AS lines FROM table_info)
