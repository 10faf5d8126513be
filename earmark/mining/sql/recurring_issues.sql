SELECT issue, count(*) AS reports, count(DISTINCT source) AS sources,
       count(*) FILTER (urgency = 'high') AS high_urgency_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) FILTER (created_at > previous + INTERVAL 720 HOUR) AS comebacks
FROM (
    SELECT *, lag(created_at) OVER (PARTITION BY issue ORDER BY created_at) AS previous
    FROM {{rows_with_issue}}
)
GROUP BY issue
HAVING reports >= 2
