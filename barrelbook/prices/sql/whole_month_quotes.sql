SELECT *, CAST(date_diff('month', instrument_start_date, instrument_end_date) + 1 AS INTEGER)
              AS month_count
FROM settlements
WHERE settlement_value IS NOT NULL AND instrument NOT LIKE '%/%' AND month_count >= 1
  AND day(instrument_start_date) = 1 AND day(instrument_end_date + 1) = 1
