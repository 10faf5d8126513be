WITH records AS (
    SELECT file_id, records[1] AS header, unnest(records) AS fields,
           generate_subscripts(records, 1) - 1 AS row_no
    FROM {{csv_fields}}
    WHERE list_has_all(records[1], ['id', 'source', 'text', 'created_at'])
)
SELECT file_id, row_no,
       coalesce(fields[list_position(header, 'id')], '') AS id,
       coalesce(fields[list_position(header, 'source')], '') AS source,
       coalesce(fields[list_position(header, 'text')], '') AS text,
       coalesce(fields[list_position(header, 'created_at')], '') AS created_at
FROM records
WHERE row_no > 0
