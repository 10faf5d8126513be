SELECT feedback_id AS id, sentiment, category, issue_summary, urgency,
       TIMESTAMP '2024-02-01' AS processed_at
FROM {{attempts_made}}
WHERE verdict = 'valid'
