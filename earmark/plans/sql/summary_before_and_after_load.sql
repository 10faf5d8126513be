WITH loaded AS {{table_after_uploads}}
SELECT 'before' AS stage, * FROM {{overall_summary}}
UNION ALL
SELECT 'after', * FROM (WITH feedback AS (FROM loaded) FROM {{overall_summary}})
