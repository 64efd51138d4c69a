-- uses: roll_calendar
SELECT settlement_date, bid.delivery_month, bid.last_trade_date,
       CAST(bid.last_trade_date - settlement_date AS INTEGER) AS days_left
FROM (
    SELECT settlement_date, unnest((SELECT list(roll_calendar) FROM roll_calendar)) AS bid
    FROM (SELECT DISTINCT settlement_date FROM settlements)
)
