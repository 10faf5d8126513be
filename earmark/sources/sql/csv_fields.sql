-- Each file as a list of records, each a list of unquoted fields.
SELECT file_id,
       list_transform(
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'),
           lambda record: list_transform(
               regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
               lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
           )
       ) AS records
FROM feedback_files
