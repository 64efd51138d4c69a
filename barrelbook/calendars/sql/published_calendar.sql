SELECT sheet_year AS year,
       CAST(nullif(trim(delivery_month), '') AS DATE) AS delivery_month,
       CAST(nullif(trim(first_trade_date), '') AS DATE) AS first_trade_date,
       CAST(nullif(trim(last_trade_date), '') AS DATE) AS last_trade_date,
       CAST(nullif(trim(notice_date), '') AS DATE) AS notice_date
FROM notice_sheet
