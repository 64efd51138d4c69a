-- uses: measurable_trades
SELECT carrier, start_date + CAST(day_no AS INTEGER) AS delivery_date, count(*) AS active_trades,
       sum(rate) AS bbl_per_day
FROM (
    SELECT carrier, start_date, rate, unnest(generate_series(1, days)) AS day_no
    FROM measurable_trades
    WHERE trade_type = 'Physical' AND carrier IS NOT NULL
)
GROUP BY ALL
