SELECT date_trunc('month', created_at)::DATE AS month, category, urgency, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, sum(length(text))::BIGINT AS text_chars
FROM feedback
GROUP BY ALL
