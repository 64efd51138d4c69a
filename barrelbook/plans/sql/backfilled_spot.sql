-- uses: rebuilt_daily_spot, extended_spot
SELECT *
FROM rebuilt_daily_spot ANTI JOIN extended_spot USING (settlement_date, market, instrument)
