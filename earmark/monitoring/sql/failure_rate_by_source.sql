SELECT source, date_trunc('week', created_at)::TIMESTAMP AS week,
       count(*) FILTER (processing_failed = 0) AS processed,
       count(*) FILTER (processing_failed = 1) AS failed,
       count(*) - processed - failed AS unflagged,
       failed / nullif(processed + failed, 0) AS failure_rate
FROM feedback
GROUP BY source, week
