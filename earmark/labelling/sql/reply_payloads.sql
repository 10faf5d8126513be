WITH steps AS (
    SELECT call_id,
           regexp_replace(reply, {{outer_whitespace}}, '', 'g') AS trimmed,
           regexp_replace(regexp_replace(trimmed, '^```json', ''), '^```', '') AS opened,
           regexp_replace(opened, '```$', '') AS closed
    FROM model_replies
)
SELECT call_id, regexp_replace(closed, {{outer_whitespace}}, '', 'g') AS payload FROM steps
