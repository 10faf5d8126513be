WITH stale AS (
    SELECT *, avg(age) OVER channel / 86400e6 AS source_avg_age_days
    FROM {{urgent_rows}}
    WINDOW channel AS (PARTITION BY source)
    QUALIFY age::HUGEINT * count(*) OVER channel > sum(age) OVER channel
)
SELECT id, source, issue_summary, category, age_days, source_avg_age_days,
       row_number() OVER (PARTITION BY source ORDER BY created_at, id) AS position
FROM stale
