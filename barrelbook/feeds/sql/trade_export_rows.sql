SELECT * REPLACE (
    CAST(try_strptime(regexp_extract(trim(start_date), '^\d+/\d+/\d{4}$'), '%m/%d/%Y') AS DATE)
        AS start_date,
    CAST(try_strptime(regexp_extract(trim(end_date), '^\d+/\d+/\d{4}$'), '%m/%d/%Y') AS DATE)
        AS end_date,
    TRY_CAST(regexp_extract(trim(volume), '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS volume,
    TRY_CAST(regexp_extract(trim(price), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS price,
    try_strptime(
        regexp_extract(trim(trade_ts), '^\d+/\d+/\d{4} \d+:\d\d:\d\d$'), '%m/%d/%Y %H:%M:%S'
    ) AS trade_ts
)
FROM trade_exports
