-- uses: party_trades
SELECT delivery_month, market, company_id,
       coalesce(sum(rate) FILTER (company_id = seller_id), 0) AS sold,
       coalesce(sum(rate) FILTER (company_id = seller_id AND price <= -15), 0) AS sold_steeply,
       coalesce(sum(rate) FILTER (company_id = buyer_id), 0) AS bought,
       sold - bought AS net_sold
FROM (SELECT *, unnest([seller_id, buyer_id]) AS company_id FROM party_trades WHERE seller_id <> buyer_id)
GROUP BY delivery_month, market, company_id
