-- The column text with its white space normalised.
coalesce(trim(regexp_replace(text, {{whitespace_class}} || '+', ' ', 'g'), ' '), '')
