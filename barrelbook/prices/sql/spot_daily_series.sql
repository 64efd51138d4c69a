-- uses: prompt_settlements
SELECT *, coalesce(delivery_month <> lag(delivery_month) OVER series, false) AS rolled,
       CASE WHEN NOT rolled THEN price - lag(price) OVER series END AS price_change
FROM (
    SELECT market, settlement_date, instrument, instrument_start_date AS delivery_month,
           settlement_value AS price
    FROM prompt_settlements
    WHERE settlement_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, settlement_date ORDER BY instrument_end_date NULLS LAST, instrument
    ) = 1
)
WINDOW series AS (PARTITION BY market ORDER BY settlement_date)
