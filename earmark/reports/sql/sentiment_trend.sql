-- The cast to decimal removes floating-point noise, so that exact halves go up.
SELECT *,
       round((negative_count / total)::DECIMAL(18, 12), 2)::DOUBLE AS negative_ratio,
       round((avg(negative_count / total) OVER recent)::DECIMAL(18, 12), 2)::DOUBLE
           AS negative_ratio_3day_avg
FROM {{daily_sentiment}}
WINDOW recent AS (ORDER BY day ROWS 2 PRECEDING)
ORDER BY day
