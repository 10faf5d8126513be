SELECT file_id,
       array_to_string(
           list_filter(['id', 'source', 'text', 'created_at'], lambda name: name NOT IN records[1]), ','
       ) AS missing_columns
FROM {{csv_fields}}
WHERE missing_columns != ''
