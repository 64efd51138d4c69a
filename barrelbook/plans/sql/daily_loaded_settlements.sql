-- uses: settlement_offers, missing_dates
SELECT * FROM settlements
UNION ALL
SELECT * EXCLUDE (file_date, fetched_at, line_no, offer_no)
FROM settlement_offers ANTI JOIN settlements USING (settlement_date, market, instrument)
WHERE file_date IN (FROM missing_dates)
QUALIFY row_number() OVER (PARTITION BY settlement_date, market, instrument ORDER BY offer_no) = 1
