SELECT CAST(year(first_trade_date) AS INTEGER) AS year, *,
       last_trade_date + CASE isodow(last_trade_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END
           AS notice_date
FROM (
    SELECT CAST(strptime(lower(nullif(trim(bid_week), '')), '%B %Y delivery') AS DATE)
               AS delivery_month,
           CAST(strptime(nullif(trim(start_date), ''), '%m/%d/%Y') AS DATE) AS first_trade_date,
           CAST(strptime(nullif(trim(end_date), ''), '%m/%d/%Y') AS DATE) AS last_trade_date
    FROM bid_weeks
)
