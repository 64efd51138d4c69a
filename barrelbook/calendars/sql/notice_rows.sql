-- uses: roll_calendar
SELECT delivery_month, first_trade_date, last_trade_date, notice_date
FROM roll_calendar
WHERE notice_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY notice_date
    ORDER BY delivery_month NULLS LAST, first_trade_date NULLS LAST, last_trade_date NULLS LAST
) = 1
