SELECT grouping(category) = 1 AS is_total, category, count(*) AS urgent_count,
       avg(age) / 86400e6 AS avg_age_days, max(age) / 86400e6 AS max_age_days,
       count(*) FILTER (age < 7 * 86400e6) AS under_7_days,
       count(*) FILTER (age >= 7 * 86400e6 AND age < 30 * 86400e6) AS from_7_days,
       count(*) FILTER (age >= 30 * 86400e6) AS from_30_days
FROM {{urgent_rows}}
GROUP BY ROLLUP (category)
