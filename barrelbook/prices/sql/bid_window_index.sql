-- uses: priced_trades, notice_rows
WITH kept AS (
    SELECT *
    FROM priced_trades ASOF JOIN notice_rows ON trade_date < notice_date
    WHERE NOT regexp_matches(instrument, '/|H|Q|Cal') AND start_date = delivery_month
      AND trade_date BETWEEN first_trade_date AND last_trade_date
)
SELECT market, delivery_month, as_of_date, count(*) AS trade_count, sum(rate) AS bbl_per_day,
       sum(rate * price) / sum(rate) AS avg_price
FROM (SELECT DISTINCT market, delivery_month, trade_date AS as_of_date FROM kept)
JOIN kept USING (market, delivery_month)
WHERE trade_date <= as_of_date
GROUP BY ALL
