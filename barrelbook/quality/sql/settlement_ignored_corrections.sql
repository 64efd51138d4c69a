-- uses: settlement_offers
SELECT offer.file_date, offer.fetched_at, offer.line_no, settlement_date, market, instrument,
       stored.market IS NOT NULL AS was_stored,
       CASE WHEN was_stored THEN stored.settlement_value ELSE earliest.settlement_value END
           AS kept_value,
       offer.settlement_value AS offered_value,
       CAST(offered_value - kept_value AS DECIMAL(19, 6)) AS difference
FROM settlement_offers AS offer
JOIN (FROM settlement_offers WHERE offer_no = 1) AS earliest
    USING (settlement_date, market, instrument)
LEFT JOIN settlements AS stored USING (settlement_date, market, instrument)
WHERE offered_value IS DISTINCT FROM kept_value
