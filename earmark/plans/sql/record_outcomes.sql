SELECT file_id, row_no, id,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN id IN (SELECT id FROM feedback) THEN 'stored'
            WHEN count(created_at) OVER earlier > 0 THEN 'repeat'
            WHEN created_at IS NULL THEN 'bad_created_at'
            ELSE 'add' END AS outcome
FROM {{typed_records}}
WINDOW earlier AS (
    PARTITION BY id ORDER BY file_id, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
