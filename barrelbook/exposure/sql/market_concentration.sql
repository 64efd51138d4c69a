-- uses: company_net_positions
SELECT delivery_month, market, side, count(*) AS companies, sum(volume) AS volume,
       max(share) AS largest_share, sum(share * share) AS concentration
FROM (
    SELECT *, volume / sum(volume) OVER (PARTITION BY delivery_month, market, side) AS share
    FROM (
        SELECT delivery_month, market, 'sell' AS side, sold AS volume FROM company_net_positions
        UNION ALL
        SELECT delivery_month, market, 'buy', bought FROM company_net_positions
    )
    WHERE volume > 0
)
GROUP BY ALL
