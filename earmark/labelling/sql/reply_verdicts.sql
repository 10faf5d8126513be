SELECT call_id,
       CASE WHEN error IS NOT NULL OR reply IS NULL THEN 'no_reply'
            WHEN NOT is_object THEN 'bad_json'
            WHEN {{insight_is_valid}} THEN 'valid'
            ELSE 'bad_fields' END AS verdict,
       if(verdict = 'valid', sentiment, NULL) AS sentiment,
       if(verdict = 'valid', category, NULL) AS category,
       if(verdict = 'valid', issue_summary, NULL) AS issue_summary,
       if(verdict = 'valid', urgency, NULL) AS urgency
FROM model_replies JOIN {{decoded_replies}} USING (call_id)
