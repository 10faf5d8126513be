SELECT count(*) AS total_reviews,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'mixed') AS mixed,
       count(*) FILTER (urgency = 'high') AS high_urgency_count,
       {{top_category}} AS top_category
FROM {{processed_rows}}
