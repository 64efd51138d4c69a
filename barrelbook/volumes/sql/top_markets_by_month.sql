-- uses: measurable_trades
WITH totals AS (
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS trade_month, market,
           sum(barrels) AS barrels
    FROM measurable_trades
    WHERE market IS NOT NULL AND trade_ts IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT trade_month,
           CAST(row_number() OVER (PARTITION BY trade_month ORDER BY totals.barrels DESC, market)
               AS INTEGER) AS market_rank,
           market, CAST(barrels AS DOUBLE) AS barrels,
           barrels / sum(barrels) OVER (PARTITION BY trade_month) AS month_share
    FROM totals
)
SELECT ranked.*, earlier.market_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.market = ranked.market
   AND earlier.trade_month = ranked.trade_month - INTERVAL 1 MONTH
WHERE ranked.market_rank <= 10
