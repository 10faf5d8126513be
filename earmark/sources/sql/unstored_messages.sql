SELECT DISTINCT message_id, id
FROM feedback_inbox ANTI JOIN feedback USING (id)
WHERE id IS NOT NULL
