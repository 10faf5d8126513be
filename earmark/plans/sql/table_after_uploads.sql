SELECT * FROM feedback UNION ALL SELECT * FROM {{rows_added_from_uploads}}
