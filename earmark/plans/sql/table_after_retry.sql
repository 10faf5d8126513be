WITH recovered AS (
    SELECT *, 0 AS processing_failed
    FROM (SELECT id, source, text, created_at FROM feedback WHERE processing_failed = 1)
    JOIN {{extracted_insights}} USING (id)
)
SELECT * FROM feedback ANTI JOIN recovered USING (id) UNION ALL SELECT * FROM recovered
