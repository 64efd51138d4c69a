-- uses: measurable_trades
SELECT trade_month, CAST(total AS DOUBLE) AS barrels,
       min(price) FILTER (10 * through >= total) AS p10,
       min(price) FILTER (2 * through >= total) AS p50,
       min(price) FILTER (10 * through >= 9 * total) AS p90
FROM (
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS trade_month, price,
           sum(barrels) OVER (PARTITION BY trade_month ORDER BY price) AS through,
           sum(barrels) OVER (PARTITION BY trade_month) AS total
    FROM measurable_trades
    WHERE market NOT IN ('CS', 'CL') AND market NOT LIKE '%/%'
      AND price IS NOT NULL AND trade_ts IS NOT NULL
)
GROUP BY trade_month, total
