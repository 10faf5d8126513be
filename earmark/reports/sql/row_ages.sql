SELECT id, (age + sign(age) * 4320000000) // 8640000000 / 10 AS age_days
FROM (SELECT id, epoch_us(TIMESTAMP '2024-02-01') - epoch_us(created_at) AS age FROM feedback)
