-- uses: party_trades, company_net_positions, latest_production_reports
SELECT delivery_month, market, traded, coalesce(net_sales, 0) AS first_sold,
       traded - untraced - first_sold AS resold, untraced, coalesce(steep_sales, 0) AS exposed,
       produced, first_sold / nullif(produced, 0) AS exchange_share
FROM (
    SELECT delivery_month, market, sum(rate) AS traded,
           coalesce(sum(rate) FILTER (seller_id IS NULL OR buyer_id IS NULL), 0) AS untraced
    FROM party_trades
    GROUP BY ALL
)
LEFT JOIN (
    SELECT delivery_month, market, sum(net_sold) AS net_sales,
           sum(net_sold * sold_steeply / sold) AS steep_sales
    FROM company_net_positions
    WHERE net_sold > 0
    GROUP BY ALL
) USING (delivery_month, market)
LEFT JOIN (
    SELECT delivery_month, market, sum(bbl_per_day) AS produced FROM latest_production_reports GROUP BY ALL
) USING (delivery_month, market)
