WITH ${timed_trips},
judged AS (
    SELECT trip_date,
        (seconds > 0 AND seconds <= 86400) IS NOT TRUE AS times,
        (isfinite(trip_distance) AND trip_distance > 0) IS NOT TRUE AS distance,
        (isfinite(passenger_count) AND passenger_count >= 1) IS NOT TRUE AS passengers,
        (isfinite(fare_amount) AND fare_amount >= 0
            AND isfinite(total_amount) AND total_amount >= 0)
            IS NOT TRUE AS amount,
        coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
            + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
            + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
            + coalesce(airport_fee, 0) AS charges,
        (isfinite(total_amount) AND isfinite(charges) AND abs(total_amount - charges) > 0.005)
            IS TRUE AS total,
        (store_and_fwd_flag IN ('Y', 'N')) IS NOT TRUE AS flag
    FROM trips
)
SELECT trip_date, count(*) AS trips,
    count(*) FILTER (times) AS bad_times,
    count(*) FILTER (distance) AS bad_distance,
    count(*) FILTER (passengers) AS bad_passengers,
    count(*) FILTER (amount) AS bad_amount,
    count(*) FILTER (total) AS bad_total,
    count(*) FILTER (flag) AS bad_flag,
    count(*) FILTER (times OR distance OR passengers OR amount OR total OR flag) AS failed_any
FROM judged
GROUP BY trip_date
