-- uses: roll_calendar
SELECT settlement_date, market, instrument, rule
FROM (
    SELECT *, 'missing_value' AS rule FROM settlements WHERE settlement_value IS NULL
    UNION ALL
    SELECT *, 'bad_period'
    FROM settlements
    WHERE (instrument_start_date <= instrument_end_date) IS NOT TRUE
    UNION ALL
    SELECT *, 'label_mismatch'
    FROM settlements
    WHERE regexp_full_match(instrument, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-\d\d')
      AND strftime(instrument_start_date, '%d %b-%Y') <> '01 ' || replace(instrument, '-', '-20')
    UNION ALL
    SELECT *, 'beyond_calendar'
    FROM settlements
    WHERE NOT EXISTS (FROM roll_calendar WHERE notice_date > settlement_date)
    UNION ALL
    SELECT *, 'no_base_price'
    FROM settlements
    ANTI JOIN (FROM settlements WHERE market = 'CS' AND settlement_value IS NOT NULL)
        USING (settlement_date, instrument)
    WHERE market NOT IN ('CS', 'CL')
)
