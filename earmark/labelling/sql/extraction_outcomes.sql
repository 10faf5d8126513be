SELECT feedback_id, attempt AS attempts, verdict AS last_verdict,
       sentiment, category, issue_summary, urgency
FROM {{attempts_made}}
WHERE verdict = 'valid' OR attempt = 3
