WITH entries AS (
    SELECT id, NULL::BIGINT AS review_id, sentiment, category, issue_summary, urgency,
           coalesce(processed_at, created_at) AS dated
    FROM feedback WHERE processing_failed = 0
    UNION ALL
    SELECT feedback_id, review_id, sentiment, category, issue_summary, urgency, reviewed_at
    FROM manual_reviews WHERE {{insight_is_valid}} AND feedback_id IN (SELECT id FROM feedback)
), changes AS (
    SELECT * FROM entries
    WINDOW in_turn AS (PARTITION BY id ORDER BY review_id IS NOT NULL, dated, review_id)
    QUALIFY [sentiment, category, issue_summary, urgency]
        IS DISTINCT FROM lag([sentiment, category, issue_summary, urgency]) OVER in_turn
), versions AS (
    SELECT id, (row_number() OVER in_turn)::INTEGER AS version, * EXCLUDE (id, dated),
           max(dated) OVER in_turn AS valid_from
    FROM changes
    WINDOW in_turn AS (PARTITION BY id ORDER BY review_id IS NOT NULL, dated, review_id)
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to FROM versions
