SELECT date_trunc('week', created_at)::TIMESTAMP AS week, category, count(*) AS category_count
FROM {{processed_rows}}
GROUP BY ALL
