-- uses: sized_trades
SELECT * FROM sized_trades WHERE rate IS NOT NULL AND volume > 0 AND days > 0
