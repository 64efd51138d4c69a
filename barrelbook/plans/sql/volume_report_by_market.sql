-- uses: monthly_volumes
SELECT strftime(delivery_month, '(%-m, %Y)') AS contract_period,
       CAST(month(delivery_month) AS INTEGER) AS month,
       CAST(year(delivery_month) AS INTEGER) AS year,
       market, 'bbls per day' AS units, volume
FROM monthly_volumes
WHERE NOT is_total
