-- The cast to decimal removes floating-point noise, so that exact halves go up.
SELECT source, created_at::DATE AS day, count(*) AS total,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       round((negative_count / total)::DECIMAL(18, 12), 2)::DOUBLE AS negative_ratio,
       round((avg(negative_count / total) OVER recent)::DECIMAL(18, 12), 2)::DOUBLE
           AS negative_ratio_3day_avg
FROM {{processed_rows}}
GROUP BY source, day
WINDOW recent AS (PARTITION BY source ORDER BY day ROWS 2 PRECEDING)
