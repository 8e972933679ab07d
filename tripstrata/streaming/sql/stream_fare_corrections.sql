WITH ${parsed_fares}
SELECT trip_id,
    first(fare ORDER BY kafka_timestamp, fare) AS first_fare, min(kafka_timestamp) AS first_seen,
    last(fare ORDER BY kafka_timestamp, fare) AS current_fare, max(kafka_timestamp) AS last_seen,
    count(*) AS messages
FROM fares
WHERE isfinite(fare)
GROUP BY trip_id
