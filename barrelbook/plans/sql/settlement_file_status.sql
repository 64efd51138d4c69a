-- uses: settlement_files
SELECT file_date, fetched_at, status, data_lines FROM settlement_files
UNION ALL
SELECT day, NULL, 'missing', 0
FROM (
    SELECT CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE)
               AS day
    FROM settlement_files
)
WHERE isodow(day) <= 5 AND day NOT IN (SELECT file_date FROM settlement_files)
