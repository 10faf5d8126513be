WITH planned AS (
    SELECT id, processing_failed, unnest([1, 2, 3]) AS attempt FROM {{rows_added_from_uploads}}
), answers AS (
    SELECT feedback_id AS id, attempt, error, verdict, decoded.* EXCLUDE (call_id)
    FROM model_replies
    JOIN (SELECT call_id, verdict FROM {{reply_verdicts}}) USING (call_id)
    JOIN {{decoded_replies}} AS decoded USING (call_id)
    QUALIFY row_number() OVER (PARTITION BY feedback_id, attempt ORDER BY call_id) = 1
)
SELECT id, attempt, coalesce(answers.verdict, 'no_reply') AS verdict, error AS transport_error,
       CASE WHEN answers.verdict = 'bad_fields' THEN concat_ws(
           ',',
           if(sentiment IN ('positive', 'negative', 'neutral', 'mixed'), NULL, 'sentiment'),
           if(category IN ('bug', 'feature_request', 'praise', 'support_experience', 'billing', 'other'),
              NULL, 'category'),
           if(length(issue_summary) <= 200, NULL, 'issue_summary'),
           if(urgency IN ('low', 'medium', 'high'), NULL, 'urgency')
       ) END AS invalid_fields,
       processing_failed
FROM planned LEFT JOIN answers USING (id, attempt)
QUALIFY attempt < min(if(answers.verdict = 'valid', attempt, 4)) OVER (PARTITION BY id)
