-- uses: roll_calendar, holidays, daily_loaded_settlements, extended_spot, loaded_trades
-- uses: benchmark_quotes, volume_report_incremental
WITH implied AS (
    SELECT settlement_date
    FROM extended_spot AS spot
    JOIN daily_loaded_settlements AS base USING (settlement_date, instrument)
    WHERE base.market = 'CS' AND spot.market NOT IN ('CS', 'CL')
), benchmarked AS (
    SELECT settlement_date
    FROM implied
    JOIN (FROM benchmark_quotes WHERE benchmark = 'wti') AS wti ON wti.price_date = settlement_date
    JOIN (FROM benchmark_quotes WHERE benchmark = 'brent') AS brent
        ON brent.price_date = settlement_date
), delivery_months AS (
    SELECT DISTINCT unnest(generate_series(
        date_trunc('month', start_date + 1), date_trunc('month', end_date), INTERVAL 1 MONTH
    ))
    FROM loaded_trades
    WHERE instrument IS NOT NULL AND end_date > start_date
)
SELECT 'settlements' AS dataset, count(*) AS row_count, max(settlement_date) AS latest_date
FROM daily_loaded_settlements
UNION ALL SELECT 'roll_calendar', count(*), NULL FROM roll_calendar
UNION ALL SELECT 'holidays', count(*), NULL FROM holidays
UNION ALL SELECT 'spot', count(*), max(settlement_date) FROM extended_spot
UNION ALL SELECT 'trades', count(*), NULL FROM loaded_trades
UNION ALL SELECT 'implied_prices', count(*), max(settlement_date) FROM implied
UNION ALL SELECT 'prices_with_benchmarks', count(*), max(settlement_date) FROM benchmarked
UNION ALL SELECT 'volume_report_by_market', count(*), NULL FROM volume_report_incremental
UNION ALL SELECT 'volume_report_total', count(*), NULL FROM delivery_months
