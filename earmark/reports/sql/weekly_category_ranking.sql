WITH counts AS {{weekly_category_counts}}
SELECT this.*,
       row_number() OVER (
           PARTITION BY this.week ORDER BY this.category_count DESC, this.category NULLS LAST
       )::INTEGER AS rank_in_week,
       this.category_count / sum(this.category_count) OVER (PARTITION BY this.week) AS share,
       this.category_count - coalesce(earlier.category_count, 0) AS count_change
FROM counts AS this
LEFT JOIN counts AS earlier
    ON earlier.week = this.week - INTERVAL 7 DAY AND earlier.category IS NOT DISTINCT FROM this.category
