-- uses: sized_listings
SELECT market, date_trunc('hour', trade_ts) AS hour_start, count(*) AS trade_count,
       min(price) AS low_price, max(price) AS high_price,
       coalesce(sum(barrels) FILTER (volume > 0 AND days > 0), 0) AS barrels
FROM sized_listings
WHERE market IS NOT NULL AND trade_ts IS NOT NULL
GROUP BY ALL
