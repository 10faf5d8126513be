WITH RECURSIVE observations AS (
    SELECT source, date_trunc('week', created_at)::TIMESTAMP AS week,
           if(sentiment = 'negative', 1, 0) AS y
    FROM {{processed_rows}}
), levels AS (
    SELECT 1 AS sweep, week, avg(y) AS level FROM observations GROUP BY week
    UNION ALL
    SELECT sweep + 1, week, avg(y - effect)
    FROM (
        SELECT sweep, week, y, avg(y - level) OVER (PARTITION BY source) AS effect
        FROM observations JOIN levels USING (week)
        WHERE sweep < 10
    )
    GROUP BY sweep, week
)
SELECT week, count(*) AS total, avg(y) AS negative_ratio, level AS adjusted_ratio
FROM observations JOIN levels USING (week)
WHERE sweep = 10
GROUP BY week, level
