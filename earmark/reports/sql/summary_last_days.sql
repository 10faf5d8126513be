WITH covered AS (
    SELECT *
    FROM (SELECT unnest([1, 7, 30]) AS days)
    LEFT JOIN {{processed_rows}}
        ON created_at >= TIMESTAMP '2024-02-01' - to_days(days) AND created_at < '2024-02-01'
), winners AS (
    SELECT days, category AS top_category
    FROM covered
    GROUP BY days, category
    QUALIFY row_number() OVER (PARTITION BY days ORDER BY count(id) DESC, min(id)) = 1
)
SELECT days, count(id) AS total_reviews,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'mixed') AS mixed,
       count(*) FILTER (urgency = 'high') AS high_urgency_count,
       top_category
FROM covered JOIN winners USING (days)
GROUP BY days, top_category
