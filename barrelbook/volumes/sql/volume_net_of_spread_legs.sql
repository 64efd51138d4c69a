-- uses: measurable_trades
WITH marked AS (
    SELECT rate, months, market LIKE '%/%' AS is_spread,
           market LIKE '%/%' AND EXISTS (
               FROM trades AS leg
               WHERE leg.market = split_part(deal.market, '/', 1) AND leg.trade_ts = deal.trade_ts
                 AND leg.instrument = deal.instrument AND leg.start_date = deal.start_date
                 AND leg.end_date = deal.end_date AND leg.volume = deal.volume
                 AND leg.trade_uom = deal.trade_uom
           ) AS is_doubled
    FROM measurable_trades AS deal
    WHERE market IS NOT NULL AND instrument IS NOT NULL
)
SELECT delivery_month, sum(rate) AS gross, coalesce(sum(rate) FILTER (is_spread), 0) AS spreads,
       coalesce(sum(rate) FILTER (is_doubled), 0) AS doubled,
       coalesce(sum(rate) FILTER (NOT is_doubled), 0) AS net
FROM (SELECT *, unnest(months) AS delivery_month FROM marked)
GROUP BY ALL
