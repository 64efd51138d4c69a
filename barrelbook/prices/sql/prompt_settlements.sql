-- uses: notice_rows
SELECT settlements.*, first_trade_date, last_trade_date, notice_date
FROM settlements ASOF JOIN notice_rows ON settlement_date < notice_date
WHERE NOT regexp_matches(instrument, '/|H|Q|Cal') AND instrument_start_date = delivery_month
