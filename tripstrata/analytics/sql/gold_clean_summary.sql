WITH raw AS (SELECT json_data, count(*) AS copies FROM bronze_trips GROUP BY json_data),
${parsed_trips},
cleaned AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date, copies,
        if(isfinite(p.total_amount), p.total_amount, NULL) AS total_amount,
        if(isfinite(p.fare_amount), p.fare_amount, NULL) AS fare_amount,
        if(isfinite(p.trip_distance), p.trip_distance, NULL) AS trip_distance,
        if(isfinite(p.tip_amount), p.tip_amount, NULL) AS tip_amount,
        if(isfinite(p.passenger_count), p.passenger_count, NULL) AS passenger_count,
        NOT (isfinite(p.total_amount) AND isfinite(p.fare_amount) AND isfinite(p.trip_distance)
            AND isfinite(p.tip_amount) AND isfinite(p.passenger_count)) AS is_blanked
    FROM parsed p
    WHERE trip_date IS NOT NULL
)
SELECT trip_date, ${six_figures},
    sum(copies - 1)::BIGINT AS dropped_copies, count(*) FILTER (is_blanked) AS blanked_trips
FROM cleaned
GROUP BY trip_date
