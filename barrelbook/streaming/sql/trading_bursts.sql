-- uses: first_listings
WITH paused AS (
    SELECT *, trade_ts > lag(trade_ts) OVER (PARTITION BY market ORDER BY trade_ts)
                         + INTERVAL 10 MINUTE AS after_pause
    FROM first_listings
    WHERE market IS NOT NULL AND trade_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY market ORDER BY trade_ts) AS burst
    FROM paused
)
SELECT market, min(trade_ts) AS first_ts, max(trade_ts) AS last_ts, count(*) AS trade_count,
       min(price) AS low_price, max(price) AS high_price
FROM numbered
GROUP BY market, burst
