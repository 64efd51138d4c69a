-- uses: monthly_volumes, sized_listings
WITH added AS (
    SELECT delivery_month, market, count(*) AS trades, sum(barrels / days) AS rate
    FROM (
        SELECT *, unnest(months) AS delivery_month
        FROM sized_listings ANTI JOIN trades USING (ref_id)
    )
    WHERE market IS NOT NULL AND instrument IS NOT NULL
    GROUP BY ALL
)
SELECT delivery_month, market, volume AS volume_before, coalesce(trades, 0) AS new_trades,
       coalesce(volume, 0) + coalesce(rate, 0) AS volume_after
FROM (FROM monthly_volumes WHERE NOT is_total) FULL JOIN added USING (delivery_month, market)
