-- uses: notice_rows
WITH points AS (
    SELECT settlement_date, market, delivery_month AS prompt_month, settlement_value AS price,
           date_diff('month', delivery_month, instrument_start_date) AS ahead
    FROM settlements ASOF JOIN notice_rows ON settlement_date < notice_date
    WHERE settlement_value IS NOT NULL AND NOT regexp_matches(instrument, '/|H|Q|Cal')
      AND ahead BETWEEN 0 AND 5 AND instrument_start_date = delivery_month + to_months(ahead)
    QUALIFY row_number() OVER (
        PARTITION BY settlement_date, market, instrument_start_date
        ORDER BY instrument_end_date NULLS LAST, instrument
    ) = 1
)
SELECT settlement_date, market, prompt_month,
       max(price) FILTER (ahead = 0) AS m1, max(price) FILTER (ahead = 1) AS m2,
       max(price) FILTER (ahead = 2) AS m3, max(price) FILTER (ahead = 3) AS m4,
       max(price) FILTER (ahead = 4) AS m5, max(price) FILTER (ahead = 5) AS m6,
       CASE sign(m2 - m1) WHEN 1 THEN 'contango' WHEN -1 THEN 'backwardation' WHEN 0 THEN 'flat' END
           AS shape
FROM points
GROUP BY settlement_date, market, prompt_month
