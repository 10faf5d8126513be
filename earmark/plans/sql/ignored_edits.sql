WITH sent AS (SELECT DISTINCT *, {{cleaned_text}} AS cleaned FROM feedback_inbox),
stored AS (SELECT *, {{cleaned_text}} AS cleaned FROM feedback)
SELECT message_id, id,
       sent.text IS NOT NULL AND sent.cleaned != stored.cleaned AS text_changed,
       coalesce(sent.source != stored.source, false) AS source_changed,
       coalesce(sent.created_at != stored.created_at, false) AS time_changed
FROM sent JOIN stored USING (id)
WHERE text_changed OR source_changed OR time_changed
