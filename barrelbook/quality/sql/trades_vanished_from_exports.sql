-- uses: loaded_trades
WITH latest AS (SELECT max(exported_at) AS moment FROM trade_exports)
SELECT ref_id, market, trade_ts, ref_id IN (SELECT ref_id FROM trades) AS was_stored,
       (SELECT max(exported_at) FROM trade_exports WHERE ref_id = loaded.ref_id) AS last_seen_at
FROM loaded_trades AS loaded
ANTI JOIN (FROM trade_exports WHERE exported_at = (FROM latest)) USING (ref_id)
WHERE trade_ts BETWEEN CAST((FROM latest) AS DATE) - INTERVAL 3 MONTH AND (FROM latest)
