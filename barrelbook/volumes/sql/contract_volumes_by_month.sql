-- uses: reported_trade_months
SELECT delivery_month, market, instrument, sum(rate) AS bbl_per_day
FROM reported_trade_months
WHERE market IS NOT NULL
GROUP BY ALL
