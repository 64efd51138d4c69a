SELECT file_date, fetched_at, line_no, line_no <> 1 AND line_text <> '' AS is_data,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM settlement_exports
