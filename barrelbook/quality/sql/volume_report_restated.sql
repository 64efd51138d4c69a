-- uses: loaded_trades, trades_vanished_from_exports
WITH standing AS (
    SELECT ref_id,
           price IS NOT NULL AND volume IS NOT NULL AND coalesce(trade_ts <= lag(trade_ts) OVER (
               PARTITION BY market, instrument, start_date, end_date, volume, trade_uom, price
               ORDER BY trade_ts, ref_id
           ) + INTERVAL 60 SECOND, false) AS is_repeat
    FROM loaded_trades ANTI JOIN trades_vanished_from_exports USING (ref_id)
), latest AS (
    SELECT ref_id, first(volume ORDER BY exported_at DESC, ingest_seq) AS latest_volume
    FROM trade_export_rows
    WHERE volume IS NOT NULL
    GROUP BY ref_id
), trade_months AS (
    SELECT market, is_repeat,
           CASE trade_uom WHEN 'BBLS' THEN 1 WHEN 'M3' THEN 6.2898e0 WHEN 'CONTRACT' THEN 1000
                WHEN 'BBLS_PER_DAY' THEN end_date - start_date END / (end_date - start_date)
               AS unit_rate,
           coalesce(volume * unit_rate, 0) AS rate,
           coalesce(coalesce(latest_volume, volume) * unit_rate, 0) AS latest_rate,
           unnest(generate_series(
               date_trunc('month', start_date + 1), date_trunc('month', end_date), INTERVAL 1 MONTH
           )) AS month
    FROM loaded_trades LEFT JOIN standing USING (ref_id) LEFT JOIN latest USING (ref_id)
    WHERE market IS NOT NULL AND instrument IS NOT NULL AND end_date > start_date
)
SELECT CAST(month AS DATE) AS delivery_month, market, sum(rate) AS reported,
       coalesce(-sum(rate) FILTER (is_repeat IS NULL), 0) AS cancelled,
       coalesce(-sum(rate) FILTER (is_repeat), 0) AS entered_twice,
       coalesce(sum(latest_rate - rate) FILTER (NOT is_repeat), 0) AS amended,
       coalesce(sum(latest_rate) FILTER (NOT is_repeat), 0) AS restated
FROM trade_months
GROUP BY ALL
