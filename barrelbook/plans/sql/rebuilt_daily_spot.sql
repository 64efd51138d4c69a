-- uses: daily_loaded_settlements, notice_rows
SELECT daily_loaded_settlements.*, first_trade_date, last_trade_date, notice_date
FROM daily_loaded_settlements ASOF JOIN notice_rows ON settlement_date < notice_date
WHERE NOT regexp_matches(instrument, '/|H|Q|Cal') AND instrument_start_date = delivery_month
