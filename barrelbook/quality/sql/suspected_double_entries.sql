SELECT ref_id, previous_ref_id, market, gap_micros // 1000000 AS gap_seconds
FROM (
    SELECT ref_id, market, lag(ref_id) OVER same_terms AS previous_ref_id,
           epoch_us(trade_ts) - epoch_us(lag(trade_ts) OVER same_terms) AS gap_micros
    FROM trades
    WHERE COLUMNS('^(market|instrument|start_date|end_date|volume|trade_uom|price|trade_ts)$')
          IS NOT NULL
    WINDOW same_terms AS (
        PARTITION BY market, instrument, start_date, end_date, volume, trade_uom, price
        ORDER BY trade_ts, ref_id
    )
)
WHERE gap_micros <= 60000000
