WITH comparisons AS (
    SELECT unnest(['sentiment', 'category', 'urgency']) AS field,
           unnest([stored.sentiment, stored.category, stored.urgency]) AS by_model,
           unnest([review.sentiment, review.category, review.urgency]) AS by_review
    FROM {{processed_rows}} AS stored JOIN {{deciding_reviews}} AS review USING (id)
), labels(field, label) AS (
    SELECT 'sentiment', unnest(['positive', 'negative', 'neutral', 'mixed'])
    UNION ALL
    SELECT 'category', unnest(['bug', 'feature_request', 'praise', 'support_experience', 'billing', 'other'])
    UNION ALL
    SELECT 'urgency', unnest(['low', 'medium', 'high'])
)
SELECT field, label,
       count(*) FILTER (by_model = label) AS model_rows,
       count(*) FILTER (by_review = label) AS review_rows,
       count(*) FILTER (by_model = label AND by_review = label) AS agreed_rows,
       agreed_rows / nullif(model_rows, 0) AS label_precision,
       agreed_rows / nullif(review_rows, 0) AS label_recall
FROM labels LEFT JOIN comparisons USING (field)
GROUP BY field, label
