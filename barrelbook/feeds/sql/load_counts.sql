-- uses: settlement_export_rows
WITH offers AS (
    SELECT 'settlements' AS feed, fetched_at AS arrived_at,
           settlement_date IS NULL OR market IS NULL OR instrument IS NULL AS is_rejected,
           stored.market IS NULL AND row_number() OVER (
               PARTITION BY settlement_date, market, instrument
               ORDER BY fetched_at, file_date, line_no
           ) = 1 AS is_first
    FROM settlement_export_rows
    LEFT JOIN settlements AS stored USING (settlement_date, market, instrument)
    UNION ALL
    SELECT 'trades', exported_at, ref_id IS NULL,
           stored.ref_id IS NULL AND row_number() OVER (PARTITION BY ref_id ORDER BY ingest_seq) = 1
    FROM trade_exports LEFT JOIN trades AS stored USING (ref_id)
)
SELECT feed, arrived_at, count(*) AS offered,
       count(*) FILTER (NOT is_rejected AND is_first) AS added,
       count(*) FILTER (NOT is_rejected AND NOT is_first) AS already_present,
       count(*) FILTER (is_rejected) AS rejected
FROM offers
GROUP BY ALL
