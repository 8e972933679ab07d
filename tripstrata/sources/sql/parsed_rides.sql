${ride_records},
raw AS (FROM rides),
${parsed_trips}
