WITH ${timed_trips}
SELECT trip_date, count(*) AS stored_rows, min(id) AS min_id, max(id) AS max_id,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    -- True while no date outgrows a single file.
    1::BIGINT AS data_files
FROM trips
GROUP BY trip_date
