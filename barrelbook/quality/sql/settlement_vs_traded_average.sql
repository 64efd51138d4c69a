-- uses: priced_trades
SELECT settlement_date, market, instrument, count(rate) AS trade_count,
       sum(rate * price) / sum(rate) AS traded_average, max(settlement_value) AS settlement_value,
       CASE count(rate) WHEN 0 THEN 'settlement_only' WHEN count(*) THEN 'trades_only'
            ELSE 'both' END AS status
FROM (
    SELECT trade_date AS settlement_date, market, instrument, rate, price FROM priced_trades
    UNION ALL BY NAME
    SELECT * FROM settlements
)
GROUP BY ALL
