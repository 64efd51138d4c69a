SELECT sheet_year AS year, holiday_name,
       CAST(strptime(
           nullif(trim(array_to_string(string_split(trim(observed_text), ' ')[2:], ' ')), ''),
           '%B %d, %Y'
       ) AS DATE) AS observed_date,
       CASE WHEN holiday_name ILIKE '%early close%' THEN 'Early Close' ELSE 'Holiday' END
           AS holiday_type
FROM holiday_sheet
