-- uses: priced_trades
SELECT trade_date, market, instrument,
       first(price ORDER BY trade_ts, ref_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_ts, ref_id) AS close_price,
       count(*) AS trade_count, CAST(sum(barrels) AS DOUBLE) AS barrels
FROM priced_trades
GROUP BY ALL
