${payload_entries},
-- The rows of `raw` with the 19 trip columns.
parsed AS (
    SELECT *
    FROM raw
    LEFT JOIN (
        SELECT json_data,
            max(as_int) FILTER (key = 'VendorID') AS vendorid,
            max(as_time) FILTER (key = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
            max(as_time) FILTER (key = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
            max(as_double) FILTER (key = 'passenger_count') AS passenger_count,
            max(as_double) FILTER (key = 'trip_distance') AS trip_distance,
            max(as_double) FILTER (key = 'RatecodeID') AS ratecodeid,
            max(as_text) FILTER (key = 'store_and_fwd_flag') AS store_and_fwd_flag,
            max(as_int) FILTER (key = 'PULocationID') AS pulocationid,
            max(as_int) FILTER (key = 'DOLocationID') AS dolocationid,
            max(as_int) FILTER (key = 'payment_type') AS payment_type,
            max(as_double) FILTER (key = 'fare_amount') AS fare_amount,
            max(as_double) FILTER (key = 'extra') AS extra,
            max(as_double) FILTER (key = 'mta_tax') AS mta_tax,
            max(as_double) FILTER (key = 'tip_amount') AS tip_amount,
            max(as_double) FILTER (key = 'tolls_amount') AS tolls_amount,
            max(as_double) FILTER (key = 'improvement_surcharge') AS improvement_surcharge,
            max(as_double) FILTER (key = 'total_amount') AS total_amount,
            max(as_double) FILTER (key = 'congestion_surcharge') AS congestion_surcharge,
            max(as_double) FILTER (key = 'Airport_fee') AS airport_fee
        FROM entries
        GROUP BY json_data
    ) USING (json_data)
)
