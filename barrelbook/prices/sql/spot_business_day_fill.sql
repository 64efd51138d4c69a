-- uses: spot_daily_series, closed_days
SELECT days.market, business_date, settlement_date AS quoted_on, price,
       CAST(business_date - settlement_date AS INTEGER) AS age_days
FROM (
    SELECT market, CAST(unnest(
               generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY)
           ) AS DATE) AS business_date
    FROM spot_daily_series
    GROUP BY market
) AS days
ASOF JOIN spot_daily_series AS quotes
    ON days.market = quotes.market AND business_date >= settlement_date
WHERE isodow(business_date) <= 5 AND business_date NOT IN (FROM closed_days)
