-- uses: settlement_offers
SELECT * EXCLUDE (file_date, fetched_at, line_no, offer_no)
FROM settlement_offers
WHERE offer_no = 1
