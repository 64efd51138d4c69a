-- uses: normalize_settlements, settlement_files
SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(settlement_date), '^\d{4}-\d\d-\d\d$') AS DATE) AS settlement_date,
    TRY_CAST(regexp_extract(trim(settlement_value), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18, 6))
        AS settlement_value,
    TRY_CAST(regexp_extract(trim(instrument_start_date), '^\d{4}-\d\d-\d\d$') AS DATE)
        AS instrument_start_date,
    TRY_CAST(regexp_extract(trim(instrument_end_date), '^\d{4}-\d\d-\d\d$') AS DATE)
        AS instrument_end_date
)
FROM normalize_settlements
SEMI JOIN (FROM settlement_files WHERE status = 'ok') USING (file_date, fetched_at)
