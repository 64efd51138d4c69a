SELECT ref_id, 'missing_field' AS rule
FROM trades
WHERE market IS NULL OR instrument IS NULL OR start_date IS NULL OR end_date IS NULL
   OR volume IS NULL OR trade_uom IS NULL OR price IS NULL OR trade_ts IS NULL
UNION ALL
SELECT ref_id, 'unknown_unit'
FROM trades
WHERE trade_uom NOT IN ('BBLS', 'M3', 'BBLS_PER_DAY', 'CONTRACT')
UNION ALL
SELECT ref_id, 'empty_period' FROM trades WHERE end_date <= start_date
UNION ALL
SELECT ref_id, 'non_positive_volume' FROM trades WHERE volume <= 0
UNION ALL
SELECT ref_id, 'never_settled'
FROM trades ANTI JOIN settlements USING (market, instrument)
WHERE market IS NOT NULL AND instrument IS NOT NULL
