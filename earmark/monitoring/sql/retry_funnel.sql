SELECT attempt, count(verdict) AS tried,
       count(*) FILTER (verdict = 'no_reply') AS no_reply,
       count(*) FILTER (verdict = 'bad_json') AS bad_json,
       count(*) FILTER (verdict = 'bad_fields') AS bad_fields,
       count(*) FILTER (verdict = 'valid') AS valid,
       sum(valid) OVER (ORDER BY attempt) / nullif(max(tried) OVER (), 0) AS success_rate
FROM (SELECT unnest([1, 2, 3]) AS attempt) LEFT JOIN {{attempts_made}} USING (attempt)
GROUP BY attempt
