WITH loaded AS MATERIALIZED {{table_after_uploads}}
SELECT report, id, week, day, source, text, issue_summary, category, urgency, sentiment, created_at,
       age_days, category_count, total, negative_count, negative_ratio, negative_ratio_3day_avg,
       total_reviews, positive, negative, neutral, mixed, high_urgency_count, top_category
FROM (
    WITH feedback AS (FROM loaded)
    SELECT 'insights_summary' AS report, * FROM {{overall_summary}}
    UNION ALL BY NAME SELECT 'issues_newest_first' AS report, * FROM {{issues_newest_first}}
    UNION ALL BY NAME SELECT 'failed_records' AS report, * FROM {{failed_records}}
    UNION ALL BY NAME SELECT 'top_category_by_week' AS report, * FROM {{top_category_by_week}}
    UNION ALL BY NAME SELECT 'sentiment_trend' AS report, * FROM {{sentiment_trend}}
    UNION ALL BY NAME SELECT 'stale_urgent_issues' AS report, * FROM {{stale_urgent_issues}}
)
