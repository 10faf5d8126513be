WITH reviewed AS (
    SELECT * FROM (SELECT id, source, text, created_at FROM feedback) JOIN {{deciding_reviews}} USING (id)
)
SELECT * FROM reviewed UNION ALL SELECT *, NULL FROM feedback ANTI JOIN reviewed USING (id)
