WITH messages AS (
    SELECT DISTINCT message_id, id, id IS NULL OR created_at IS NULL AS is_rejected,
           CASE WHEN received_at < '2024-01-15' THEN 1 WHEN received_at < '2024-01-25' THEN 2 ELSE 3 END
               AS run_no
    FROM feedback_inbox
), outcomes AS (
    SELECT run_no,
           CASE WHEN is_rejected THEN 'rejected'
                WHEN id IN (SELECT id FROM feedback) THEN 'skipped'
                WHEN row_number() OVER (PARTITION BY id, is_rejected ORDER BY run_no, message_id) > 1
                    THEN 'skipped'
                WHEN sentiment IS NULL THEN 'failed'
                ELSE 'processed' END AS outcome
    FROM messages LEFT JOIN {{extracted_insights}} USING (id)
), runs AS (
    SELECT run_no, count(outcome) AS messages,
           count(*) FILTER (outcome = 'rejected') AS rejected,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'processed') AS processed,
           count(*) FILTER (outcome = 'failed') AS failed
    FROM (SELECT unnest([1, 2, 3]) AS run_no) LEFT JOIN outcomes USING (run_no)
    GROUP BY run_no
)
SELECT *, ((SELECT count(*) FROM feedback) + sum(processed + failed) OVER (ORDER BY run_no))::BIGINT
              AS table_rows
FROM runs
