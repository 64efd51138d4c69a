SELECT * FROM settlements WHERE NOT regexp_matches(instrument, '/|H|Q|Cal')
