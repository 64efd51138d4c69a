SELECT market, instrument, count(*) AS estimated_trades
FROM trades
WHERE market IS NOT NULL AND instrument IS NOT NULL
GROUP BY market, instrument
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
