-- One row per id and attempt, up to and including the first valid one.
WITH answers AS (
    SELECT *
    FROM model_replies JOIN {{reply_verdicts}} USING (call_id)
    QUALIFY row_number() OVER (PARTITION BY feedback_id, attempt ORDER BY call_id) = 1
), planned AS (
    SELECT feedback_id, unnest([1, 2, 3]) AS attempt
    FROM (SELECT DISTINCT feedback_id FROM model_replies)
)
SELECT feedback_id, attempt, call_id, model_name, coalesce(answers.verdict, 'no_reply') AS verdict,
       sentiment, category, issue_summary, urgency
FROM planned LEFT JOIN answers USING (feedback_id, attempt)
QUALIFY attempt <= min(if(answers.verdict = 'valid', attempt, 3)) OVER (PARTITION BY feedback_id)
