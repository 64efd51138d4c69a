-- uses: spot_daily_series
WITH smoothed AS (
    SELECT market, settlement_date, price_change,
           sqrt(list_reduce(
               list(pow(price_change, 2)) OVER (PARTITION BY market ORDER BY settlement_date),
               lambda variance, square: 0.94 * variance + 0.06 * square
           )) AS volatility
    FROM spot_daily_series
    WHERE price_change IS NOT NULL
)
SELECT *, price_change / nullif(lag(volatility) OVER series, 0) AS shock
FROM smoothed
WINDOW series AS (PARTITION BY market ORDER BY settlement_date)
