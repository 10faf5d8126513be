SELECT day, (200 * negative_count + total) // (2 * total) / 100 AS negative_ratio
FROM {{daily_sentiment}}
