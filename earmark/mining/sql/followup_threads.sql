WITH RECURSIVE citations AS (
    SELECT *
    FROM (
        SELECT id, try_cast(unnest(regexp_extract_all(text, '#([0-9]+)', 1)) AS BIGINT) AS other
        FROM feedback
    )
    WHERE other != id AND other IN (SELECT id FROM feedback)
), links AS (
    SELECT id, other FROM citations UNION SELECT other, id FROM citations
), reached AS (
    SELECT id, id AS origin FROM links GROUP BY id HAVING id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, thread_id, count(*) OVER (PARTITION BY thread_id) AS thread_size,
       row_number() OVER (PARTITION BY thread_id ORDER BY created_at, id) AS position
FROM feedback JOIN (SELECT id, min(origin) AS thread_id FROM reached GROUP BY id) USING (id)
