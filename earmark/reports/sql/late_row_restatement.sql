WITH judged AS (
    SELECT created_at::DATE AS day, processed_at,
           coalesce(processed_at >= day + INTERVAL 1 DAY, false) AS late,
           if(sentiment = 'negative', 1, 0) AS negative
    FROM {{processed_rows}}
)
SELECT day, count(*) AS total, count(*) FILTER (late) AS late_rows, avg(negative) AS negative_ratio,
       avg(negative) FILTER (NOT late) AS negative_ratio_at_close, max(processed_at) AS settled_at
FROM judged
GROUP BY day
HAVING late_rows > 0
