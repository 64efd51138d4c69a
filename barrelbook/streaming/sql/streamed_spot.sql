-- uses: first_loaded_settlements, notice_rows
WITH loaded AS (
    SELECT * FROM settlements
    UNION ALL
    SELECT *
    FROM first_loaded_settlements ANTI JOIN settlements USING (settlement_date, market, instrument)
)
SELECT loaded.*, first_trade_date, last_trade_date, notice_date
FROM loaded ASOF JOIN notice_rows ON settlement_date < notice_date
WHERE NOT regexp_matches(instrument, '/|H|Q|Cal') AND instrument_start_date = delivery_month
