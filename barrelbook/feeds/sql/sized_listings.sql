-- uses: first_listings
SELECT *, end_date - start_date AS days,
       volume * CASE trade_uom WHEN 'BBLS' THEN 1 WHEN 'M3' THEN 6.2898e0 WHEN 'CONTRACT' THEN 1000
                               WHEN 'BBLS_PER_DAY' THEN days END AS barrels,
       CASE WHEN days > 0 THEN CAST(generate_series(
           date_trunc('month', start_date + 1), date_trunc('month', end_date), INTERVAL 1 MONTH
       ) AS DATE[]) END AS months
FROM first_listings
