SELECT spread.settlement_date, spread.market, spread.instrument,
       split_part(spread.market, '/', 1) AS first_leg,
       split_part(spread.market, '/', 2) AS second_leg,
       spread.settlement_value AS spread_value,
       a.settlement_value AS first_value, b.settlement_value AS second_value,
       CAST(spread_value - (first_value - second_value) AS DECIMAL(19, 6)) AS mismatch
FROM settlements AS spread
LEFT JOIN settlements AS a
    ON a.settlement_date = spread.settlement_date AND a.instrument = spread.instrument
   AND a.market = split_part(spread.market, '/', 1)
LEFT JOIN settlements AS b
    ON b.settlement_date = spread.settlement_date AND b.instrument = spread.instrument
   AND b.market = split_part(spread.market, '/', 2)
WHERE regexp_full_match(spread.market, '[^/]+/[^/]+')
