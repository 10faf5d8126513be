WITH daily AS (
    SELECT category, created_at::DATE AS day, count(*) AS negative_count
    FROM {{processed_rows}}
    WHERE sentiment = 'negative' AND category IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.negative_count), 0) / 28 AS baseline
FROM daily AS this
LEFT JOIN daily AS earlier
    ON earlier.category = this.category AND this.day - earlier.day BETWEEN 1 AND 28
WHERE this.negative_count >= 5 AND this.day >= (SELECT min(day) + 28 FROM daily)
GROUP BY this.category, this.day, this.negative_count
HAVING this.negative_count * 28 > 3 * coalesce(sum(earlier.negative_count), 0)
