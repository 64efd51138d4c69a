-- uses: measurable_trades
SELECT *, sum(added) OVER (PARTITION BY market, delivery_month ORDER BY trade_date) AS cumulative,
       cumulative / sum(added) OVER (PARTITION BY market, delivery_month) AS share_of_final
FROM (
    SELECT market, delivery_month, trade_date, sum(rate) AS added
    FROM (SELECT *, unnest(months) AS delivery_month FROM measurable_trades)
    WHERE market IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
)
