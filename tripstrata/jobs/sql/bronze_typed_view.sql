WITH raw AS (FROM bronze_trips), ${parsed_trips}
SELECT * EXCLUDE (json_data) FROM parsed
