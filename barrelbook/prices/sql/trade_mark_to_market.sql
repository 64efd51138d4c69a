-- uses: measurable_trades
WITH marks AS (
    SELECT market, instrument, settlement_date AS mark_date, settlement_value AS mark_value
    FROM settlements
    WHERE settlement_value IS NOT NULL AND settlement_date <= DATE '2024-06-01'
    QUALIFY row_number() OVER (PARTITION BY market, instrument ORDER BY settlement_date DESC) = 1
)
SELECT ref_id, CAST(barrels AS DOUBLE) AS barrels, price, mark_date, mark_value,
       (mark_value - price) * CAST(barrels AS DOUBLE) AS buyer_gain
FROM measurable_trades LEFT JOIN marks USING (market, instrument)
WHERE market IS NOT NULL AND instrument IS NOT NULL AND price IS NOT NULL
