-- uses: party_trades
WITH owed AS (
    SELECT delivery_month, market, seller_id, buyer_id, sum(rate) AS volume FROM party_trades GROUP BY ALL
)
SELECT delivery_month, market, there.seller_id AS company_id, there.buyer_id AS counterparty_id,
       there.volume AS sold, back.volume AS bought, least(sold, bought) AS booked_out
FROM owed there JOIN owed back USING (delivery_month, market)
WHERE there.seller_id = back.buyer_id AND there.buyer_id = back.seller_id
  AND there.seller_id < there.buyer_id
