SELECT id, coalesce(source, '') AS source, {{cleaned_text}} AS text, created_at
FROM {{first_messages}} ANTI JOIN feedback USING (id)
