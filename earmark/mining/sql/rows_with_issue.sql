SELECT *, array_to_string(regexp_extract_all(lower(issue_summary), '[\pL\pN]+'), ' ') AS issue
FROM {{processed_rows}}
WHERE issue != ''
