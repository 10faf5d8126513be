WITH counted AS (
    SELECT id, category, sentiment, created_at::DATE AS day
    FROM {{processed_rows}}
    WHERE category IS NOT NULL
), grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counted))::DATE AS day
    FROM (SELECT DISTINCT category FROM counted)
)
SELECT category, day, count(id) AS total, count(*) FILTER (sentiment = 'negative') AS negative_count,
       sum(negative_count) OVER recent / nullif(sum(total) OVER recent, 0) AS negative_ratio_3day
FROM grid LEFT JOIN counted USING (category, day)
GROUP BY category, day
WINDOW recent AS (PARTITION BY category ORDER BY day ROWS 2 PRECEDING)
