SELECT 'top_category_by_week' AS report, row_number() OVER (ORDER BY week) AS position,
       week::VARCHAR AS week, category, category_count AS count
FROM {{top_category_by_week}}
UNION ALL BY NAME
SELECT 'sentiment_trend' AS report, row_number() OVER (ORDER BY day) AS position,
       * REPLACE (day::VARCHAR AS day)
FROM {{sentiment_trend}}
UNION ALL BY NAME
SELECT 'stale_urgent_issues' AS report, row_number() OVER (ORDER BY age_days DESC, id) AS position, *
FROM {{stale_urgent_issues}}
