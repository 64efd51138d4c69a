-- uses: index_prices, prompt_settlements
WITH final AS (
    SELECT market, window_start, window_end, as_of_date, avg_price AS index_price
    FROM index_prices
    WHERE COLUMNS('^(market|window_start|window_end|as_of_date|avg_price)$') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, window_start, window_end ORDER BY as_of_date DESC, avg_price DESC
    ) = 1
)
SELECT final.*, count(settlement_value) AS spot_rows, avg(settlement_value) AS spot_average
FROM final
LEFT JOIN prompt_settlements AS spot
    ON spot.market = final.market
   AND settlement_date BETWEEN window_start AND least(window_end, as_of_date)
GROUP BY ALL
