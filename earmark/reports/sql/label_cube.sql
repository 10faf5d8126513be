SELECT grouping(source, category, sentiment, urgency)::INTEGER AS rolled_up,
       source, category, sentiment, urgency, count(*) AS row_count
FROM {{processed_rows}}
GROUP BY CUBE (source, category, sentiment, urgency)
HAVING count(*) > 0
