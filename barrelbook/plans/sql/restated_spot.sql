-- uses: historical_calendar, prompt_settlements
WITH estimated AS (
    SELECT * FROM historical_calendar
    WHERE notice_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY notice_date
        ORDER BY delivery_month NULLS LAST, first_trade_date NULLS LAST, last_trade_date NULLS LAST
    ) = 1
),
earlier AS (
    SELECT settlements.*, first_trade_date, last_trade_date, notice_date
    FROM settlements ASOF JOIN estimated ON settlement_date < notice_date
    WHERE NOT regexp_matches(instrument, '/|H|Q|Cal') AND instrument_start_date = delivery_month
)
SELECT *, notice_date AS old_notice_date, 'deleted' AS change
FROM earlier ANTI JOIN prompt_settlements USING (settlement_date, market, instrument)
UNION ALL
SELECT *, NULL, 'inserted'
FROM prompt_settlements ANTI JOIN earlier USING (settlement_date, market, instrument)
UNION ALL
SELECT later.*, earlier.notice_date, 'updated'
FROM prompt_settlements later JOIN earlier USING (settlement_date, market, instrument)
WHERE later.first_trade_date IS DISTINCT FROM earlier.first_trade_date
   OR later.last_trade_date IS DISTINCT FROM earlier.last_trade_date
   OR later.notice_date IS DISTINCT FROM earlier.notice_date
