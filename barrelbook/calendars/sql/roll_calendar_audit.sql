-- uses: published_calendar, historical_calendar, closed_days
WITH listed AS (
    SELECT date_trunc('month', delivery_month) AS month, notice_date, true AS on_sheet
    FROM published_calendar
    UNION ALL
    SELECT date_trunc('month', delivery_month), notice_date, false FROM historical_calendar
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM listed
), counted AS (
    SELECT CAST(month AS DATE) AS delivery_month,
           count(*) FILTER (NOT on_sheet) AS history_rows,
           count(*) FILTER (on_sheet) AS sheet_rows,
           min(notice_date) FILTER (NOT on_sheet) AS estimated_notice,
           min(notice_date) FILTER (on_sheet) AS published_notice
    FROM months LEFT JOIN listed USING (month)
    GROUP BY month
)
SELECT *, CAST(published_notice - estimated_notice AS INTEGER) AS gap_days,
       coalesce(estimated_notice IN (FROM closed_days), false) AS estimate_on_holiday
FROM counted
