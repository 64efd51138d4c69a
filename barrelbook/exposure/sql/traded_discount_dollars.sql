-- uses: measurable_trades
SELECT CAST(date_trunc('month', start_date + CAST(day_no AS INTEGER)) AS DATE) AS delivery_month,
       market, sum(rate) AS barrels,
       coalesce(sum(rate * -price) FILTER (price < 0), 0) AS discount_dollars,
       coalesce(sum(rate * price) FILTER (price > 0), 0) AS premium_dollars
FROM (
    SELECT market, start_date, rate, price, unnest(generate_series(1, days)) AS day_no
    FROM measurable_trades
    WHERE market NOT IN ('CS', 'CL') AND market NOT LIKE '%/%' AND price IS NOT NULL
)
GROUP BY ALL
