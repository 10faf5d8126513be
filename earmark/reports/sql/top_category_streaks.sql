WITH winners AS (
    SELECT source, date_trunc('week', created_at)::TIMESTAMP AS week, category, count(*) AS size
    FROM {{processed_rows}}
    WHERE category IS NOT NULL
    GROUP BY source, week, category
    QUALIFY row_number() OVER (PARTITION BY source, week ORDER BY count(*) DESC, category) = 1
), islands AS (
    SELECT *, week - INTERVAL 7 DAY * row_number() OVER (PARTITION BY source, category ORDER BY week)
                  AS island
    FROM winners
)
SELECT source, min(week) AS first_week, max(week) AS last_week, category, count(*) AS weeks,
       sum(size)::BIGINT AS category_count
FROM islands
GROUP BY source, category, island
