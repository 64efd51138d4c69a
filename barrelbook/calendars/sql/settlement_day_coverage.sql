-- uses: closed_days
WITH counted AS (
    SELECT CAST(day AS DATE) AS day, count(market) AS row_count,
           count(DISTINCT market) AS market_count
    FROM generate_series(DATE '2023-01-01', DATE '2024-05-31', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN settlements ON settlement_date = day
    GROUP BY ALL
)
SELECT today.day AS settlement_date,
       CASE WHEN today.row_count > 0 THEN 'loaded'
            WHEN isodow(today.day) > 5 THEN 'weekend'
            WHEN today.day IN (FROM closed_days) THEN 'holiday'
            ELSE 'missing' END AS status,
       today.row_count, today.market_count, loaded.row_count AS previous_row_count
FROM counted AS today
ASOF LEFT JOIN (FROM counted WHERE row_count > 0) AS loaded ON today.day > loaded.day
