-- Silver with each trip's pickup date and its duration in seconds.
trips AS (
    SELECT *, tpep_pickup_datetime::DATE AS trip_date,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds
    FROM silver_trips
)
