-- uses: sized_trades
SELECT ref_id, days AS day_count, rate AS bbl_per_day, months[1] AS first_month,
       months[-1] AS last_month, CAST(coalesce(len(months), 0) AS INTEGER) AS month_count
FROM sized_trades
