SELECT settlement_date, instrument, settlement_value AS wti_cma FROM settlements WHERE market = 'CS'
