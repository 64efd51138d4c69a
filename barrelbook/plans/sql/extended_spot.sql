-- uses: prompt_settlements, rebuilt_daily_spot
SELECT *, false AS appended FROM prompt_settlements
UNION ALL
SELECT *, true
FROM rebuilt_daily_spot
WHERE coalesce(settlement_date > (SELECT max(settlement_date) FROM prompt_settlements), true)
