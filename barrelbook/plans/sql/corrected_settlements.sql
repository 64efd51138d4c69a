-- uses: settlement_offers
WITH latest AS (
    SELECT * EXCLUDE (file_date, fetched_at, line_no, offer_no)
    FROM settlement_offers
    WHERE settlement_value IS NOT NULL
    QUALIFY offer_no = max(offer_no) OVER (PARTITION BY settlement_date, market, instrument)
)
SELECT stored.* REPLACE (
           coalesce(latest.settlement_value, stored.settlement_value) AS settlement_value
       ),
       CASE WHEN latest.settlement_value IS NULL
              OR latest.settlement_value = stored.settlement_value THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM settlements AS stored LEFT JOIN latest USING (settlement_date, market, instrument)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN settlements USING (settlement_date, market, instrument)
