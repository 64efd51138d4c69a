-- uses: whole_month_quotes
WITH months AS (
    SELECT settlement_date, market, instrument_end_date AS month_end,
           arg_min(settlement_value, instrument) AS price
    FROM whole_month_quotes
    WHERE month_count = 1
    GROUP BY ALL
)
SELECT strip.settlement_date, strip.market, instrument, settlement_value AS strip_value,
       month_count, CAST(count(price) AS INTEGER) AS months_quoted,
       CASE WHEN months_quoted = month_count
            THEN sum(price * day(month_end)) / sum(day(month_end)) END AS monthly_average
FROM whole_month_quotes AS strip
LEFT JOIN months
    ON months.settlement_date = strip.settlement_date AND months.market = strip.market
   AND month_end BETWEEN instrument_start_date AND instrument_end_date
WHERE month_count > 1
GROUP BY strip.settlement_date, strip.market, instrument, settlement_value, month_count
