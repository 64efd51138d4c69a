-- uses: unseen_trades
SELECT * FROM trades
UNION ALL
SELECT * EXCLUDE (exported_at) FROM unseen_trades
