-- uses: trade_export_rows
WITH sightings AS (
    SELECT ref_id, exported_at, price, volume
    FROM trade_export_rows
    WHERE ref_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ref_id, exported_at ORDER BY ingest_seq) = 1
), changes AS (
    SELECT *
    FROM sightings
    WINDOW trade AS (PARTITION BY ref_id ORDER BY exported_at)
    QUALIFY row_number() OVER trade = 1 OR price IS DISTINCT FROM lag(price) OVER trade
         OR volume IS DISTINCT FROM lag(volume) OVER trade
), versions AS (
    SELECT ref_id, CAST(row_number() OVER trade AS INTEGER) AS version, price, volume,
           exported_at AS valid_from, lead(exported_at) OVER trade AS valid_to
    FROM changes
    WINDOW trade AS (PARTITION BY ref_id ORDER BY exported_at)
)
SELECT versions.*, count(*) AS sightings
FROM versions JOIN sightings USING (ref_id)
WHERE exported_at >= valid_from AND (exported_at < valid_to OR valid_to IS NULL)
GROUP BY ALL
