WITH comparisons AS (
    SELECT model_name, unnest(['sentiment', 'category', 'urgency']) AS field,
           unnest([stored.sentiment, stored.category, stored.urgency]) AS old_label,
           unnest([again.sentiment, again.category, again.urgency]) AS new_label
    FROM {{processed_rows}} AS stored JOIN {{attempts_made}} AS again ON id = feedback_id
    WHERE verdict = 'valid'
)
SELECT *, count(*) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY model_name, field, old_label) AS share
FROM comparisons
WHERE old_label IS NOT NULL
GROUP BY model_name, field, old_label, new_label
