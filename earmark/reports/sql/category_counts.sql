SELECT category, count(*) AS category_count FROM {{processed_rows}} GROUP BY category
