-- uses: measurable_trades
SELECT *, barrels / sum(barrels) OVER (PARTITION BY market) AS market_share
FROM (
    SELECT market, CAST(date_diff('month', trade_date, start_date) AS INTEGER) AS months_ahead,
           count(*) AS trade_count, CAST(sum(barrels) AS DOUBLE) AS barrels
    FROM measurable_trades
    WHERE market IS NOT NULL AND trade_ts IS NOT NULL
    GROUP BY ALL
)
