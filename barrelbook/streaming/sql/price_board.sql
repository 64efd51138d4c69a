-- uses: settlement_offers
SELECT market, instrument, days[1] AS latest_date, prices[1] AS latest_value,
       days[2] AS previous_date, prices[2] AS previous_value,
       CAST(prices[1] - prices[2] AS DECIMAL(19, 6)) AS price_change
FROM (
    SELECT market, instrument, list(settlement_date ORDER BY settlement_date DESC) AS days,
           list(price ORDER BY settlement_date DESC) AS prices
    FROM (
        SELECT settlement_date, market, instrument, arg_min(settlement_value, offer_no) AS price
        FROM settlement_offers
        WHERE settlement_value IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
