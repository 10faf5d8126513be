WITH failures AS (
    SELECT id AS feedback_id, created_at::DATE AS entered FROM feedback WHERE processing_failed = 1
), events(day, step) AS (
    SELECT entered, 1 FROM failures
    UNION ALL
    SELECT greatest(entered, min(reviewed_at)::DATE), -1
    FROM failures JOIN manual_reviews USING (feedback_id)
    WHERE {{insight_is_valid}}
    GROUP BY feedback_id, entered
)
SELECT day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       (sum(sum(step)) OVER (ORDER BY day))::BIGINT AS waiting
FROM events
GROUP BY day
