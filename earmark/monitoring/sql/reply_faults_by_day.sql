SELECT model_name, called_at::DATE AS day, count(*) AS calls,
       count(*) FILTER (verdict = 'no_reply') AS no_reply,
       count(*) FILTER (verdict = 'bad_json') AS bad_json,
       count(*) FILTER (verdict = 'bad_fields') AS bad_fields,
       count(*) FILTER (verdict = 'valid') AS valid,
       count(*) FILTER (
           verdict = 'valid' AND payload != regexp_replace(reply, {{outer_whitespace}}, '', 'g')
       ) AS valid_fenced
FROM model_replies JOIN {{reply_verdicts}} USING (call_id) JOIN {{reply_payloads}} USING (call_id)
GROUP BY ALL
