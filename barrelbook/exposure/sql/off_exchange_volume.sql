-- uses: latest_production_reports, monthly_volumes
SELECT delivery_month, produced, coalesce(volume, 0) AS traded, produced - traded AS off_exchange
FROM (
    SELECT delivery_month, sum(bbl_per_day) AS produced FROM latest_production_reports GROUP BY ALL
)
LEFT JOIN (FROM monthly_volumes WHERE is_total) USING (delivery_month)
