-- uses: spot_daily_series
WITH pairs AS (
    SELECT market, settlement_date,
           lag(price) OVER (PARTITION BY market ORDER BY settlement_date) AS previous_price, price
    FROM spot_daily_series
), lines AS (
    SELECT market, regr_slope(price, previous_price) AS persistence,
           regr_intercept(price, previous_price) AS intercept
    FROM pairs
    WHERE settlement_date < DATE '2024-02-01' AND previous_price IS NOT NULL
    GROUP BY market
    HAVING count(*) >= 30 AND count(DISTINCT previous_price) > 1
)
SELECT pairs.*, persistence, intercept + persistence * previous_price AS forecast
FROM pairs JOIN lines USING (market)
WHERE settlement_date >= DATE '2024-02-01'
