-- uses: measurable_trades
SELECT unnest(months) AS delivery_month, market, seller_id, buyer_id, rate, price
FROM measurable_trades LEFT JOIN trade_parties USING (ref_id)
WHERE market NOT IN ('CS', 'CL') AND market NOT LIKE '%/%' AND trade_type = 'Physical'
