-- uses: settlement_lines
SELECT file_date, fetched_at, any_value(fields) FILTER (line_no = 1) AS header,
       count(*) FILTER (is_data) AS data_lines,
       CASE WHEN header IS NULL OR NOT list_has_all(
                header, ['Product', 'Location', 'Transportation', 'Basis', 'Product ID']
            ) THEN 'bad_header'
            WHEN count(fields) < count(*) OR max(len(fields)) > len(header) THEN 'malformed'
            WHEN data_lines = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM settlement_lines
GROUP BY file_date, fetched_at
