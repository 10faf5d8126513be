WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS lines,
        list_filter(lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS filled
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM texts
), windows AS (
    SELECT doc_id, i, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM numbered
    QUALIFY i + 7 <= n
), twins AS (
    SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT i + step) AS n FROM twins, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed
        OR 100 * n_dup_lines > 50 * len(lines)
        OR 100 * len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2]))
            > 40 * n_words
        OR 100 * n_symbols > 4 * length(body)
        OR 100 * len(regexp_extract_all(body, '\p{Lu}')) > 30 * length(body)
        OR 100 * len(regexp_extract_all(body, '[0-9]')) > 40 * length(body)
    ) AS kept
FROM texts LEFT JOIN covered USING (doc_id)
