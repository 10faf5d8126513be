WITH reviewed AS MATERIALIZED {{table_after_reviews}}, relabelled AS (
    SELECT *, 0 AS processing_failed, 'relabelled' AS outcome
    FROM (SELECT id, source, text, created_at FROM reviewed WHERE review_id IS NULL)
    JOIN (WITH model_replies AS (FROM backfill_replies) FROM {{extracted_insights}}) USING (id)
)
SELECT * FROM relabelled
UNION ALL
SELECT * EXCLUDE (review_id), if(review_id IS NULL, 'kept', 'reviewed')
FROM reviewed ANTI JOIN relabelled USING (id)
