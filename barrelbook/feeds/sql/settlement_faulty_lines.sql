-- uses: settlement_lines, settlement_files
SELECT settlement_exports.*,
       CASE WHEN status = 'bad_header' THEN 'bad_header'
            WHEN fields IS NULL THEN 'wrongly_quoted'
            ELSE 'too_many_fields' END AS fault
FROM settlement_exports
JOIN settlement_lines USING (file_date, fetched_at, line_no)
JOIN settlement_files USING (file_date, fetched_at)
WHERE (status = 'bad_header' AND line_no = 1)
   OR (status = 'malformed' AND (fields IS NULL OR len(fields) > len(header)))
