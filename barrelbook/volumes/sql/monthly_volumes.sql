-- uses: reported_trade_months
SELECT delivery_month, market, false AS is_total, sum(rate) AS volume
FROM reported_trade_months
WHERE market IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT delivery_month, 'All Markets', true, sum(rate) FROM reported_trade_months GROUP BY ALL
