-- The keys of a trip payload and how each is read.
declared AS (
    SELECT unnest(['VendorID', 'PULocationID', 'DOLocationID', 'payment_type']) AS key,
        'int' AS kind
    UNION ALL SELECT unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']), 'time'
    UNION ALL SELECT 'store_and_fwd_flag', 'text'
    UNION ALL SELECT unnest([
        'passenger_count', 'trip_distance', 'RatecodeID', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge', 'Airport_fee'
    ]), 'double'
)
