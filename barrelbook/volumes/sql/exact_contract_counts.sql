WITH traded AS (
    SELECT CAST(trade_ts AS DATE) AS day, market, instrument, count(*) AS trades
    FROM trades
    WHERE market IS NOT NULL AND instrument IS NOT NULL AND trade_ts IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT day AS trade_date, sum(trades) AS trade_count, count(*) AS contracts_day
    FROM traded
    GROUP BY day
)
SELECT days.*, count(DISTINCT (market, instrument)) AS contracts_90_days
FROM days JOIN traded ON day BETWEEN trade_date - 89 AND trade_date
GROUP BY ALL
