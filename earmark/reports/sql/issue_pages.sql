SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS position, (position + 99) // 100 AS page
FROM {{issues_newest_first}}
