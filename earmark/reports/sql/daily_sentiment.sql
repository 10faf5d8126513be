SELECT created_at::DATE AS day, count(*) AS total,
       count(*) FILTER (sentiment = 'negative') AS negative_count
FROM {{processed_rows}}
GROUP BY ALL
