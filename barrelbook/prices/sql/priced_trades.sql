-- uses: measurable_trades
SELECT *
FROM measurable_trades
WHERE market IS NOT NULL AND instrument IS NOT NULL AND price IS NOT NULL AND trade_ts IS NOT NULL
