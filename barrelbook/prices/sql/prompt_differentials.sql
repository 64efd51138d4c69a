-- uses: prompt_settlements
SELECT settlement_date, market, instrument,
       CAST(round(settlement_value, 3) AS DECIMAL(18, 3)) AS differential,
       instrument_start_date, instrument_end_date, first_trade_date, last_trade_date, notice_date
FROM prompt_settlements
WHERE market NOT IN ('CS', 'CL')
