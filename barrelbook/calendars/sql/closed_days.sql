-- uses: holidays
SELECT DISTINCT observed_date
FROM holidays
WHERE holiday_type = 'Holiday' AND observed_date IS NOT NULL
