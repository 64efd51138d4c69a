-- uses: prompt_settlements
SELECT settlement_date, spot.market, instrument,
       CAST(round(spot.settlement_value, 3) AS DECIMAL(18, 3)) AS differential,
       CAST(round(base.settlement_value + differential, 3) AS DECIMAL(18, 3)) AS implied_price,
       base.settlement_value AS wti_cma, spot.instrument_start_date, spot.instrument_end_date,
       first_trade_date, last_trade_date, notice_date
FROM prompt_settlements AS spot JOIN settlements AS base USING (settlement_date, instrument)
WHERE base.market = 'CS' AND spot.market NOT IN ('CS', 'CL')
