WITH edges AS (
    SELECT model_name, unnest([called_at, called_at + to_milliseconds(latency_ms)]) AS instant,
           unnest([1, -1]) AS step
    FROM model_replies
    WHERE latency_ms > 0
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY model_name ORDER BY instant) AS level FROM edges
)
SELECT model_name, date_trunc('hour', instant) AS hour_start, count(*) AS calls,
       max(level)::BIGINT AS peak_in_flight
FROM levels
WHERE step = 1
GROUP BY ALL
