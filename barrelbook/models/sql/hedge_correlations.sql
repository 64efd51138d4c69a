-- uses: spot_daily_series
WITH busiest AS (
    SELECT market
    FROM trades
    WHERE market IS NOT NULL
    GROUP BY market
    ORDER BY count(*) DESC, market
    LIMIT 10
), paired AS (
    SELECT own.market, hedge.market AS hedge_market, own.price_change AS y, hedge.price_change AS x
    FROM spot_daily_series AS own JOIN spot_daily_series AS hedge USING (settlement_date)
    WHERE hedge.market IN (FROM busiest) AND hedge.market <> own.market
      AND x IS NOT NULL AND y IS NOT NULL
)
SELECT market, hedge_market, count(*) AS day_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS hedge_ratio
FROM paired
GROUP BY market, hedge_market
HAVING count(*) >= 30
