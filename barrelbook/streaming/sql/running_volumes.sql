-- uses: sized_listings
SELECT delivery_month, market, count(*) AS trade_count, coalesce(sum(barrels / days), 0) AS volume
FROM (SELECT *, unnest(months) AS delivery_month FROM sized_listings)
WHERE market IS NOT NULL AND instrument IS NOT NULL
GROUP BY ALL
