-- Prices are widened to eight places so that halving twice stays exact.
WITH centred AS (
    SELECT ref_id, CAST(trade_ts AS DATE) AS trade_date, market, instrument, price,
           median(CAST(price AS DECIMAL(28, 8))) OVER contract_day AS centre
    FROM trades
    WHERE COLUMNS('^(market|instrument|price|trade_ts)$') IS NOT NULL
    WINDOW contract_day AS (PARTITION BY CAST(trade_ts AS DATE), market, instrument)
    QUALIFY count(*) OVER contract_day >= 5
), scaled AS (
    SELECT *, median(abs(price - centre)) OVER (PARTITION BY trade_date, market, instrument)
                  AS scale
    FROM centred
)
SELECT ref_id, trade_date, market, instrument, price, CAST(centre AS DOUBLE) AS median_price,
       CAST(scale AS DOUBLE) AS median_deviation
FROM scaled
WHERE abs(price - centre) > greatest(1, 6 * scale)
