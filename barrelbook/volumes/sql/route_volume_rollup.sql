-- uses: measurable_trades
SELECT CAST(3 - grouping(trade_type) - grouping(carrier) - grouping(delivery_point) AS INTEGER)
           AS depth,
       trade_type, carrier, delivery_point, count(*) AS trade_count,
       count(DISTINCT market) AS market_count, CAST(sum(barrels) AS DOUBLE) AS barrels
FROM measurable_trades
GROUP BY ROLLUP (trade_type, carrier, delivery_point)
HAVING count(*) > 0
