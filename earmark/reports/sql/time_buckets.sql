SELECT id, date_trunc('week', created_at)::TIMESTAMP AS week, created_at::DATE AS day FROM feedback
