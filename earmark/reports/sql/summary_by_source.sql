WITH winners AS (
    SELECT source, category AS top_category
    FROM {{processed_rows}}
    GROUP BY source, category
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, min(id)) = 1
)
SELECT source, count(id) AS total_reviews,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'mixed') AS mixed,
       count(*) FILTER (urgency = 'high') AS high_urgency_count,
       top_category
FROM (SELECT DISTINCT source FROM feedback)
LEFT JOIN {{processed_rows}} USING (source)
LEFT JOIN winners USING (source)
GROUP BY source, top_category
