-- age is in microseconds.
SELECT *, epoch_us(TIMESTAMP '2024-02-01') - epoch_us(created_at) AS age
FROM {{processed_rows}} JOIN {{row_ages}} USING (id)
WHERE urgency = 'high'
