SELECT min(id) AS first_id, count(*) AS row_count, count(DISTINCT sentiment) AS sentiments,
       count(DISTINCT category) AS categories, count(DISTINCT urgency) AS urgencies,
       max(agreeing) AS agreeing_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY text, sentiment, category, urgency) AS agreeing
    FROM {{processed_rows}}
)
GROUP BY text
HAVING greatest(sentiments, categories, urgencies) > 1
