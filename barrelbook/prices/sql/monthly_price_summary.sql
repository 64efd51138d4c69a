-- uses: prices_with_benchmarks
SELECT market, delivery_month, count(*) AS day_count,
       min(lowest) AS min_differential, max(highest) AS max_differential,
       avg(differential) AS avg_differential, avg(implied_price) AS avg_implied_price,
       avg(wti) AS avg_wti, avg(brent) AS avg_brent
FROM (
    SELECT market, instrument_start_date AS delivery_month, settlement_date,
           min(differential) AS lowest, max(differential) AS highest,
           avg(differential) AS differential, avg(implied_price) AS implied_price,
           avg(wti_spot) AS wti, avg(brent_spot) AS brent
    FROM prices_with_benchmarks
    WHERE implied_price IS NOT NULL AND wti_spot IS NOT NULL AND brent_spot IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
