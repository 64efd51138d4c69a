-- uses: reported_trade_months
SELECT delivery_month, market, sum(rate) AS all_months,
       sum(CASE WHEN trade_uom = 'BBLS_PER_DAY' THEN rate ELSE rate * days / (days + 1) END)
           AS inclusive_days,
       coalesce(sum(rate) FILTER (delivery_month = months[1]), 0) AS first_month_only
FROM reported_trade_months
WHERE market IS NOT NULL
GROUP BY ALL
