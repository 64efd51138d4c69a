-- uses: spot_daily_series
WITH gaps AS (
    SELECT today.market, today.settlement_date, today.price,
           CASE WHEN today.rolled THEN coalesce(eve.settlement_value, today.price) - previous.price
                ELSE 0 END AS roll_gap
    FROM spot_daily_series AS today
    ASOF LEFT JOIN spot_daily_series AS previous
        ON today.market = previous.market AND today.settlement_date > previous.settlement_date
    LEFT JOIN settlements AS eve
        ON eve.market = today.market AND eve.instrument = today.instrument
       AND eve.settlement_date = previous.settlement_date
)
SELECT *, price + coalesce(sum(roll_gap) OVER (
           PARTITION BY market ORDER BY settlement_date
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ), 0) AS adjusted_price
FROM gaps
