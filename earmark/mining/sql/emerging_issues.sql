WITH counts AS (
    SELECT date_trunc('week', created_at)::TIMESTAMP AS week, issue, count(*) AS reports
    FROM {{rows_with_issue}}
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.reports, 0) AS previous_reports
    FROM counts AS this
    LEFT JOIN counts AS earlier ON earlier.issue = this.issue AND earlier.week = this.week - INTERVAL 7 DAY
)
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY reports - previous_reports DESC, issue)::INTEGER
           AS rank_in_week,
       issue, reports, previous_reports
FROM compared
WHERE reports > previous_reports
QUALIFY rank_in_week <= 10
