SELECT CAST(day AS DATE) AS settlement_date
FROM generate_series(DATE '2024-02-29', DATE '2024-05-31', INTERVAL 1 DAY) AS days(day)
WHERE isodow(day) <= 5 AND CAST(day AS DATE) NOT IN (SELECT settlement_date FROM settlements)
