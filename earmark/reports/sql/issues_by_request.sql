WITH issues AS {{issues_newest_first}}
SELECT 'high_bug' AS request, * FROM issues WHERE urgency = 'high' AND category = 'bug'
UNION ALL SELECT 'high_any', * FROM issues WHERE urgency = 'high'
UNION ALL SELECT 'any_billing', * FROM issues WHERE category = 'billing'
UNION ALL SELECT 'unknown', * FROM issues WHERE urgency = 'someday'
ORDER BY request, created_at DESC, id
