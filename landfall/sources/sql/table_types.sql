-- The Type property of each catalog entry.
SELECT DISTINCT table_id,
       [line[7:] FOR line IN string_split(information, chr(10)) IF line ^@ 'Type: '][1]
           AS table_type
FROM table_info
