SELECT id, 'bad_flag' AS rule FROM feedback WHERE coalesce(processing_failed, -1) NOT IN (0, 1)
UNION ALL
SELECT id, 'unclean_text' FROM feedback WHERE text != {{cleaned_text}}
UNION ALL
SELECT id, 'bad_sentiment' FROM {{processed_rows}}
WHERE coalesce(sentiment, '') NOT IN ('positive', 'negative', 'neutral', 'mixed')
UNION ALL
SELECT id, 'bad_category' FROM {{processed_rows}}
WHERE coalesce(category, '')
    NOT IN ('bug', 'feature_request', 'praise', 'support_experience', 'billing', 'other')
UNION ALL
SELECT id, 'bad_urgency' FROM {{processed_rows}} WHERE coalesce(urgency, '') NOT IN ('low', 'medium', 'high')
UNION ALL
SELECT id, 'bad_summary' FROM {{processed_rows}} WHERE issue_summary IS NULL OR length(issue_summary) > 200
UNION ALL
SELECT id, 'no_processed_at' FROM {{processed_rows}} WHERE processed_at IS NULL
UNION ALL
SELECT id, 'failed_with_insight' FROM feedback
WHERE processing_failed = 1
  AND coalesce(sentiment, category, issue_summary, urgency, processed_at::VARCHAR) IS NOT NULL
