-- DuckDB's JSON parser accepts trailing commas, so they are looked for outside the strings.
WITH objects AS (
    SELECT call_id,
           CASE WHEN payload LIKE '{%' AND json_valid(payload) AND NOT regexp_matches(
               regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]'
           ) THEN payload END AS object
    FROM {{reply_payloads}}
), members AS (
    SELECT call_id, object IS NOT NULL AS is_object,
           list_reverse(json_keys(object)) AS names,
           list_reverse(list_transform(
               json_extract(object, '$.*'),
               lambda member: CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END
           )) AS strings
    FROM objects
)
SELECT call_id, is_object,
       strings[list_position(names, 'sentiment')] AS sentiment,
       strings[list_position(names, 'category')] AS category,
       strings[list_position(names, 'issue_summary')] AS issue_summary,
       strings[list_position(names, 'urgency')] AS urgency
FROM members
