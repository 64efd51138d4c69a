WITH known AS (SELECT ref_id FROM trades UNION SELECT ref_id FROM trade_exports WHERE ref_id IS NOT NULL)
SELECT ref_id, 'no_parties' AS rule FROM known ANTI JOIN trade_parties USING (ref_id)
UNION ALL
SELECT ref_id, 'unknown_trade' FROM trade_parties ANTI JOIN known USING (ref_id)
UNION ALL
SELECT ref_id, 'missing_party' FROM trade_parties WHERE seller_id IS NULL OR buyer_id IS NULL
UNION ALL
SELECT ref_id, 'self_trade' FROM trade_parties WHERE seller_id = buyer_id
