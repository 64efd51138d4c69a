-- uses: settlement_offers
SELECT settlement_date, quoted.market, instrument,
       CAST(round(quoted.settlement_value, 3) AS DECIMAL(18, 3)) AS differential,
       base.settlement_value AS wti_cma,
       CAST(round(wti_cma + differential, 3) AS DECIMAL(18, 3)) AS implied_price,
       greatest(quoted.fetched_at, base.fetched_at) AS available_at
FROM settlement_offers AS quoted JOIN settlement_offers AS base USING (settlement_date, instrument)
WHERE quoted.offer_no = 1 AND base.offer_no = 1
  AND base.market = 'CS' AND quoted.market NOT IN ('CS', 'CL')
