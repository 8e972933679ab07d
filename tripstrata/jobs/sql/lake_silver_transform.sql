WITH ${parsed_fares}
SELECT * FROM fares
