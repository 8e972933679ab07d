WITH ${parsed_rides}
SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    total_amount
FROM parsed
WHERE tpep_pickup_datetime IS NOT NULL
