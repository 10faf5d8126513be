WITH calls AS (SELECT *, date_trunc('hour', called_at) AS hour FROM model_replies),
down AS (
    SELECT hour, hour - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour) AS island
    FROM calls
    GROUP BY hour
    HAVING count(*) >= 3 AND count(error) * 2 > count(*)
)
SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS calls,
       count(error) AS errors, count(DISTINCT feedback_id) FILTER (error IS NOT NULL) AS affected_ids
FROM calls JOIN down USING (hour)
GROUP BY island
