SELECT *, CAST(trade_ts AS DATE) AS trade_date, CAST(end_date - start_date AS INTEGER) AS days,
       volume * CASE trade_uom WHEN 'BBLS' THEN 1 WHEN 'M3' THEN 6.2898 WHEN 'CONTRACT' THEN 1000
                               WHEN 'BBLS_PER_DAY' THEN days END AS barrels,
       CASE WHEN trade_uom = 'BBLS_PER_DAY' THEN volume ELSE barrels / nullif(days, 0) END AS rate,
       CASE WHEN days > 0 THEN CAST(generate_series(
           date_trunc('month', start_date + 1), date_trunc('month', end_date), INTERVAL 1 MONTH
       ) AS DATE[]) END AS months
FROM trades
