SELECT message_id, id, source, text, created_at
FROM feedback_inbox
WHERE id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id) = 1
