-- uses: implied_prices
SELECT market, count(*) AS row_count, regr_slope(differential, wti_cma) AS slope,
       regr_intercept(differential, wti_cma) AS intercept,
       CASE WHEN count(DISTINCT differential) > 1 THEN pow(corr(differential, wti_cma), 2) END
           AS r_squared
FROM implied_prices
WHERE differential IS NOT NULL AND wti_cma IS NOT NULL
GROUP BY market
HAVING count(*) >= 30 AND count(DISTINCT wti_cma) > 1
