SELECT DISTINCT message_id, {{cleaned_text}} AS text FROM feedback_inbox
