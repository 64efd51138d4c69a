-- uses: published_calendar, historical_calendar
SELECT * FROM published_calendar
UNION ALL
SELECT * FROM historical_calendar
WHERE delivery_month < (SELECT min(delivery_month) FROM published_calendar)
   OR (SELECT count(delivery_month) FROM published_calendar) = 0
