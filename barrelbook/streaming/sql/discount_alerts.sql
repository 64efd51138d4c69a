-- uses: trade_export_rows
-- Between two recoveries, only the first steep trade raises an alert.
WITH first_seen AS (
    SELECT *
    FROM trade_export_rows
    WHERE ref_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY exported_at, ingest_seq) = 1
), watched AS (
    SELECT *, count(*) FILTER (price > -14) OVER (
               PARTITION BY market, instrument ORDER BY exported_at, trade_ts, ref_id
           ) AS recoveries
    FROM first_seen
    WHERE market NOT IN ('CS', 'CL') AND instrument IS NOT NULL AND trade_ts IS NOT NULL
), raised AS (
    SELECT ref_id, market, instrument, exported_at, trade_ts, price
    FROM watched
    WHERE price <= -15
    QUALIFY row_number() OVER (
        PARTITION BY market, instrument, recoveries ORDER BY exported_at, trade_ts, ref_id
    ) = 1
)
SELECT *, CAST(row_number() OVER (
           PARTITION BY market, instrument ORDER BY exported_at, trade_ts, ref_id
       ) AS INTEGER) AS alert_no
FROM raised
