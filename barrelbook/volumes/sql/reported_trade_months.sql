-- uses: sized_trades
SELECT * REPLACE (coalesce(rate, 0) AS rate), unnest(months) AS delivery_month
FROM sized_trades
WHERE instrument IS NOT NULL
