WITH retried AS MATERIALIZED {{table_after_retry}},
after_reviews AS MATERIALIZED (
    WITH feedback AS (FROM retried) SELECT * EXCLUDE (review_id) FROM {{table_after_reviews}}
), edited AS (
    WITH feedback AS (FROM after_reviews) SELECT * EXCLUDE (action) FROM {{table_after_edits}}
)
SELECT stage, created_at::DATE AS day, source, category, count(*) AS total,
       count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (urgency = 'high') AS high_urgency_count
FROM (
    SELECT 'retry' AS stage, * FROM retried
    UNION ALL SELECT 'review', * FROM after_reviews
    UNION ALL SELECT 'edit', * FROM edited
)
WHERE processing_failed = 0
GROUP BY ALL
