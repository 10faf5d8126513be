-- Whether the four insight columns satisfy the schema; never null.
coalesce(
    sentiment IN ('positive', 'negative', 'neutral', 'mixed')
    AND category IN ('bug', 'feature_request', 'praise', 'support_experience', 'billing', 'other')
    AND urgency IN ('low', 'medium', 'high')
    AND length(issue_summary) <= 200,
    false
)
