SELECT CASE lower(rtrim(market)) WHEN 'cushing, ok' THEN 'wti' WHEN 'europe brent' THEN 'brent' END
           AS benchmark,
       price_date, quote_value
FROM benchmark_prices
WHERE lower(rtrim(delivery_period)) = 'spot price fob'
