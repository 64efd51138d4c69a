-- uses: settlement_lines, settlement_files
SELECT file_date, fetched_at, line_no,
       nullif(fields[list_position(header, 'Settlement Date')], '') AS settlement_date,
       nullif(fields[list_position(header, 'Product Code')], '') AS market,
       nullif(fields[list_position(header, 'Instrument')], '') AS instrument,
       nullif(fields[list_position(header, 'Settlement Price')], '') AS settlement_value,
       nullif(fields[list_position(header, 'Instrument Start Date')], '') AS instrument_start_date,
       nullif(fields[list_position(header, 'Instrument End Date')], '') AS instrument_end_date
FROM settlement_lines JOIN settlement_files USING (file_date, fetched_at)
WHERE is_data AND status <> 'bad_header' AND len(fields) <= len(header)
