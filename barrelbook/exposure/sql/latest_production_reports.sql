SELECT *
FROM production
WHERE field_id IS NOT NULL AND delivery_month IS NOT NULL AND isfinite(bbl_per_day)
QUALIFY row_number() OVER (
    PARTITION BY field_id, delivery_month
    ORDER BY reported_on DESC NULLS LAST, bbl_per_day DESC, market NULLS LAST
) = 1
