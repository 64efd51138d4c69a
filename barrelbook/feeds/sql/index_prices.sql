SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(trade_count), '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS trade_count,
    TRY_CAST(regexp_extract(trim(bbl_per_day), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS bbl_per_day,
    TRY_CAST(regexp_extract(trim(m3), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS m3,
    TRY_CAST(regexp_extract(trim(avg_price), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS avg_price,
    TRY_CAST(regexp_extract(trim(window_start), '^\d{4}-\d\d-\d\d$') AS DATE) AS window_start,
    TRY_CAST(regexp_extract(trim(window_end), '^\d{4}-\d\d-\d\d$') AS DATE) AS window_end,
    TRY_CAST(regexp_extract(trim(as_of_date), '^\d{4}-\d\d-\d\d$') AS DATE) AS as_of_date
)
FROM index_exports
