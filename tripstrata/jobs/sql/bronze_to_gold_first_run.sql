WITH ${parsed_rides}
SELECT tpep_pickup_datetime::DATE AS trip_date, ${six_figures}
FROM parsed
WHERE trip_date IS NOT NULL
GROUP BY trip_date
