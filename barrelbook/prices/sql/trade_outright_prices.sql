SELECT ref_id, trades.market, CAST(round(price, 3) AS DECIMAL(18, 3)) AS differential,
       settlement_date AS base_date, settlement_value AS wti_cma,
       CAST(round(wti_cma + differential, 3) AS DECIMAL(18, 3)) AS outright_price
FROM trades
ASOF LEFT JOIN (FROM settlements WHERE market = 'CS' AND settlement_value IS NOT NULL) AS base
    ON trades.instrument = base.instrument AND CAST(trade_ts AS DATE) >= settlement_date
WHERE trades.market NOT IN ('CS', 'CL') AND trades.market NOT LIKE '%/%'
