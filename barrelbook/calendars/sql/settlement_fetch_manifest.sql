-- uses: missing_dates
SELECT settlement_date,
       strftime(settlement_date, 'landing/%Y-%m-%d/%Y-%m-%d.csv') AS file_path,
       NOT EXISTS (FROM settlements) AS first_load
FROM missing_dates
