SELECT avg(age) / 86400e6 AS avg_age_days FROM {{urgent_rows}}
