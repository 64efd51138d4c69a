-- uses: implied_prices, benchmark_quotes
SELECT implied_prices.*, wti.quote_value AS wti_spot, brent.quote_value AS brent_spot
FROM implied_prices
JOIN benchmark_quotes AS wti ON wti.benchmark = 'wti' AND wti.price_date = settlement_date
JOIN benchmark_quotes AS brent ON brent.benchmark = 'brent' AND brent.price_date = settlement_date
