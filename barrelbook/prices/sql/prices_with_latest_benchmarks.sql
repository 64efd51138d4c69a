-- uses: implied_prices, benchmark_quotes
WITH latest AS (
    SELECT settlement_date, market, instrument, implied_price,
           max({'day': price_date, 'spot': quote_value}) FILTER (benchmark = 'wti') AS wti,
           max({'day': price_date, 'spot': quote_value}) FILTER (benchmark = 'brent') AS brent
    FROM implied_prices
    LEFT JOIN (FROM benchmark_quotes WHERE quote_value IS NOT NULL)
        ON price_date BETWEEN settlement_date - 7 AND settlement_date
    GROUP BY ALL
)
SELECT settlement_date, market, instrument, implied_price,
       wti.day AS wti_date, wti.spot AS wti_spot, brent.day AS brent_date, brent.spot AS brent_spot,
       CAST(wti.spot - implied_price AS DECIMAL(19, 6)) AS discount_to_wti,
       CAST(brent.spot - implied_price AS DECIMAL(19, 6)) AS discount_to_brent
FROM latest
