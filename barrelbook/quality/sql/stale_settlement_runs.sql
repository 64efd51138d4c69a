SELECT market, instrument, min(settlement_date) AS first_date, max(settlement_date) AS last_date,
       count(*) AS quote_count, settlement_value, bool_or(is_last) AS still_open
FROM (
    SELECT *, lead(settlement_date) OVER contract IS NULL AS is_last,
           row_number() OVER contract - row_number() OVER (
               PARTITION BY market, instrument, settlement_value ORDER BY settlement_date
           ) AS other_quotes
    FROM settlements
    WHERE settlement_value IS NOT NULL
    WINDOW contract AS (PARTITION BY market, instrument ORDER BY settlement_date)
)
GROUP BY market, instrument, settlement_value, other_quotes
HAVING count(*) >= 5
