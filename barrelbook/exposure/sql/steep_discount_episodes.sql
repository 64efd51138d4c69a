-- uses: spot_daily_series, measurable_trades
WITH episodes AS (
    SELECT market, min(settlement_date) AS first_date, max(settlement_date) AS last_date,
           count(*) AS quote_count, min(price) AS worst_price,
           first(settlement_date ORDER BY price, settlement_date) AS worst_date
    FROM (
        SELECT *, count(*) FILTER (price > -15) OVER (PARTITION BY market ORDER BY settlement_date)
                      AS milder_days
        FROM spot_daily_series
        WHERE market NOT IN ('CS', 'CL')
    )
    WHERE price <= -15
    GROUP BY market, milder_days
)
SELECT episodes.*, CAST(coalesce(sum(barrels), 0) AS DOUBLE) AS barrels_traded
FROM episodes
LEFT JOIN measurable_trades AS trade
    ON trade.market = episodes.market AND trade_date BETWEEN first_date AND last_date
GROUP BY ALL
