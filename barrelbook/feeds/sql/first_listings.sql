-- uses: trade_export_rows
SELECT * EXCLUDE (ingest_seq, exported_at), exported_at
FROM trade_export_rows
WHERE ref_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY ingest_seq) = 1
