WITH first_records AS (
    SELECT typed.id, source, {{cleaned_text}} AS text, typed.created_at
    FROM {{typed_records}} AS typed JOIN {{csv_records}} USING (file_id, row_no)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY typed.id ORDER BY file_id, row_no) = 1
)
SELECT *, (sentiment IS NULL)::INTEGER AS processing_failed
FROM first_records LEFT JOIN {{extracted_insights}} USING (id)
