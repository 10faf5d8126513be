WITH counts AS (
    SELECT category, word, count(*) FILTER (sentiment = 'negative') AS negative_rows,
           count(*) - negative_rows AS other_rows
    FROM (
        SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\pN]+'))) AS word
        FROM {{processed_rows}}
        WHERE category IS NOT NULL
    )
    GROUP BY category, word
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY (negative_rows + 1) / (other_rows + 1) DESC, word
       )::INTEGER AS position,
       word, negative_rows, other_rows
FROM counts
WHERE negative_rows >= 5
QUALIFY position <= 20
