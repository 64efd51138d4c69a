-- uses: reported_trade_months
SELECT delivery_month, trade.market, sum(rate) AS total_bbl_per_day,
       coalesce(sum(rate) FILTER (settlement_value <= -15), 0) AS exposed_bbl_per_day,
       coalesce(sum(rate) FILTER (settlement_value IS NULL), 0) AS unpriced_bbl_per_day
FROM reported_trade_months AS trade
LEFT JOIN settlements
    ON settlements.market = trade.market AND settlements.instrument = trade.instrument
   AND settlement_date = trade_date
WHERE trade.market NOT IN ('CS', 'CL')
GROUP BY ALL
