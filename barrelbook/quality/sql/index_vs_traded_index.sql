-- uses: index_prices, bid_window_index
WITH published AS (
    SELECT market, CAST(try_strptime(trim(bid_window), '%B %Y') AS DATE) AS delivery_month,
           as_of_date, trade_count AS index_trades, avg_price AS index_price
    FROM index_prices
    WHERE COLUMNS('^(market|as_of_date|avg_price)$') IS NOT NULL AND delivery_month IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, delivery_month, as_of_date
        ORDER BY avg_price DESC, trade_count DESC NULLS LAST
    ) = 1
)
SELECT published.*, traded.as_of_date AS last_traded_on,
       coalesce(traded.trade_count, 0) AS stored_trades, avg_price AS traded_price,
       index_price - avg_price AS price_gap
FROM published
ASOF LEFT JOIN bid_window_index AS traded
    ON published.market = traded.market AND published.delivery_month = traded.delivery_month
   AND published.as_of_date >= traded.as_of_date
