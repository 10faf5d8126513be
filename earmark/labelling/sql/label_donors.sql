WITH donors AS (
    SELECT text, id AS donor_id, sentiment, category, issue_summary, urgency
    FROM feedback
    WHERE processing_failed = 0 AND sentiment || category || issue_summary || urgency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY id) = 1
)
SELECT id, donor_id, sentiment, category, issue_summary, urgency
FROM {{new_queued_feedback}} LEFT JOIN donors USING (text)
