SELECT feedback_id AS id, sentiment, category, issue_summary, urgency,
       reviewed_at AS processed_at, 0 AS processing_failed, review_id
FROM manual_reviews
WHERE {{insight_is_valid}}
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY reviewed_at DESC, review_id DESC) = 1
