WITH texts AS (
    SELECT id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words, len(words) AS length,
           count(*) OVER () AS all_rows, avg(length) OVER () AS mean_length
    FROM feedback
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders
    FROM (
        SELECT *, count(*) AS times
        FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts)
        GROUP BY ALL
    )
), terms AS (
    SELECT search, unnest(string_split(search, ' ')) AS word
    FROM (SELECT unnest(['route planner freezes', 'charged cancelled', 'battery']) AS search)
), scores AS (
    SELECT search, id,
           sum(ln(1 + (all_rows - holders + 0.5) / (holders + 0.5)) * 2.2 * times
               / (times + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM terms JOIN postings USING (word)
    GROUP BY ALL
)
SELECT search,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, id)::INTEGER AS position,
       id, score
FROM scores
QUALIFY position <= 20
