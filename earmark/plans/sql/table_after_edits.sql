WITH latest AS (
    SELECT id, coalesce(source, '') AS source, {{cleaned_text}} AS text, created_at
    FROM feedback_inbox
    WHERE id IS NOT NULL AND feedback_inbox.text IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id DESC) = 1
), written AS (
    SELECT *, (sentiment IS NULL)::INTEGER AS processing_failed,
           if(id IN (SELECT id FROM feedback), 'updated', 'inserted') AS action
    FROM (FROM latest ANTI JOIN (SELECT id, {{cleaned_text}} AS text FROM feedback) USING (id, text))
    LEFT JOIN {{extracted_insights}} USING (id)
)
SELECT * FROM written UNION ALL SELECT *, 'kept' FROM feedback ANTI JOIN written USING (id)
