-- uses: latest_production_reports, spot_daily_series
SELECT delivery_month, market, produced, count(price) AS price_days,
       avg(price) AS avg_differential, produced * avg(CAST(price <= -15 AS INTEGER)) AS exposed,
       produced * day(last_day(delivery_month)) * avg(price) AS dollar_impact
FROM (
    SELECT delivery_month, market, sum(bbl_per_day) AS produced
    FROM latest_production_reports
    WHERE market NOT IN ('CS', 'CL')
    GROUP BY ALL
)
LEFT JOIN spot_daily_series USING (delivery_month, market)
GROUP BY delivery_month, market, produced
