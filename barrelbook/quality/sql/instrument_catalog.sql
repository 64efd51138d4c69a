SELECT instrument,
       CASE WHEN regexp_matches(instrument, 'Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec')
                THEN 'Monthly'
            WHEN instrument LIKE '%H%' THEN 'Half year'
            WHEN instrument LIKE '%Cal%' THEN 'Calendar year'
            WHEN instrument LIKE '%Q%' THEN 'Quarter'
       END || CASE WHEN instrument LIKE '%/%' THEN '_dual' ELSE '' END AS instrument_type,
       NOT regexp_matches(instrument, '/|H|Q|Cal') AS spot_eligible,
       coalesce(settled, 0) AS settlement_rows, coalesce(traded, 0) AS trade_rows
FROM (SELECT instrument, count(*) AS settled FROM settlements GROUP BY ALL)
FULL JOIN (SELECT instrument, count(*) AS traded FROM trades GROUP BY ALL) USING (instrument)
WHERE instrument IS NOT NULL
