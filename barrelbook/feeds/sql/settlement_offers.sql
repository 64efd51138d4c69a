-- uses: settlement_export_rows
SELECT *, row_number() OVER (
           PARTITION BY settlement_date, market, instrument ORDER BY fetched_at, file_date, line_no
       ) AS offer_no
FROM settlement_export_rows
WHERE settlement_date IS NOT NULL AND market IS NOT NULL AND instrument IS NOT NULL
