-- uses: sized_trades
SELECT market, instrument, start_date, end_date, count(*) AS trade_count,
       count(*) - count(rate) AS unrated_count, coalesce(sum(rate), 0) AS bbl_per_day
FROM sized_trades
WHERE market IS NOT NULL AND instrument IS NOT NULL AND days IS NOT NULL
GROUP BY ALL
