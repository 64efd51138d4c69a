-- uses: spot_daily_series
SELECT today.market, today.settlement_date, count(*) AS quote_count,
       avg(recent.price) AS mean_price, min(recent.price) AS min_price,
       max(recent.price) AS max_price, stddev_samp(recent.price_change) AS volatility
FROM spot_daily_series AS today
JOIN spot_daily_series AS recent
    ON recent.market = today.market
   AND recent.settlement_date BETWEEN today.settlement_date - 29 AND today.settlement_date
GROUP BY ALL
