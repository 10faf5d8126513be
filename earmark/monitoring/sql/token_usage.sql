SELECT model_name,
       CASE WHEN verdict != 'valid' THEN 'unusable'
            WHEN call_id IN (SELECT call_id FROM {{attempts_made}}) THEN 'kept'
            ELSE 'surplus' END AS outcome,
       count(*) AS calls,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(reply_tokens), 0)::BIGINT AS reply_tokens,
       avg(latency_ms) AS avg_latency_ms
FROM model_replies JOIN {{reply_verdicts}} USING (call_id)
GROUP BY ALL
