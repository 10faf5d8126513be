SELECT file_id, count(outcome) AS records,
       count(*) FILTER (outcome LIKE 'bad%') AS rejected,
       count(*) FILTER (outcome IN ('stored', 'repeat')) AS skipped,
       count(*) FILTER (outcome = 'add' AND sentiment IS NOT NULL) AS processed,
       count(*) FILTER (outcome = 'add' AND sentiment IS NULL) AS failed
FROM feedback_files
LEFT JOIN {{record_outcomes}} USING (file_id)
LEFT JOIN {{extracted_insights}} USING (id)
GROUP BY file_id
