WITH ${timed_trips},
kinds AS (
    SELECT *, kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL AS has_place,
        CASE
            WHEN has_place AND kafka_generation IS NOT NULL THEN 'log_key'
            WHEN bronze_id IS NOT NULL THEN 'bronze_id'
            WHEN has_place THEN 'content'
        END AS matched_by
    FROM trips
)
SELECT id,
    CASE matched_by
        WHEN 'log_key'
            THEN min(id) OVER (PARTITION BY kafka_generation, kafka_partition, kafka_offset)
        WHEN 'bronze_id' THEN min(id) OVER (PARTITION BY matched_by, bronze_id)
        WHEN 'content' THEN min(id) OVER (
            PARTITION BY matched_by, kafka_partition, kafka_offset, vendorid, tpep_pickup_datetime,
                tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
                store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
                mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
                congestion_surcharge, airport_fee
        )
    END AS kept_id,
    trip_date, matched_by
FROM kinds
QUALIFY id > kept_id
