WITH parts AS (
    SELECT file_id, row_no, id AS raw_id,
           regexp_extract(
               regexp_replace(created_at, '^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3'),
               '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?:(:\d\d)(\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['day', 'clock', 'seconds', 'fraction', 'sign', 'hours', 'minutes']
           ) AS p
    FROM {{csv_records}}
), typed AS (
    SELECT file_id, row_no,
           CASE WHEN regexp_full_match(raw_id, ' *[+-]?\d+ *') THEN try_cast(raw_id AS BIGINT) END AS id,
           coalesce(try_cast(p.hours AS INTEGER) * 60 + try_cast(p.minutes AS INTEGER), 0) AS shift,
           coalesce(nullif(p.clock, ''), '00:00') || coalesce(nullif(p.seconds, ''), ':00') AS clock,
           CASE WHEN p.day >= '0001' AND clock < '24' AND coalesce(p.minutes, '') < '60' AND shift <= 1080
                THEN try_cast(concat(p.day, ' ', clock, p.fraction[:7]) AS TIMESTAMP)
                     - to_minutes(if(p.sign = '-', -shift, shift)) END AS created_at
    FROM parts
)
SELECT file_id, row_no, id, created_at,
       CASE WHEN id IS NULL THEN 'bad_id' WHEN created_at IS NULL THEN 'bad_created_at' END
           AS reject_reason
FROM typed
