-- uses: notice_rows
SELECT settlement_date, market, instrument, settlement_value, notice_rows.*,
       CAST(date_diff('month', delivery_month, instrument_start_date) AS INTEGER) AS months_ahead
FROM settlements ASOF LEFT JOIN notice_rows ON settlement_date < notice_date
