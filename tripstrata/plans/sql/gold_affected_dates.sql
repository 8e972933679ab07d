WITH ${stored_positions}
SELECT tpep_pickup_datetime::DATE AS trip_date, count(*) AS new_rows, min(id) AS first_id,
    max(id) AS last_id
FROM silver_trips
WHERE id > (FROM gold_position) AND trip_date IS NOT NULL
GROUP BY trip_date
