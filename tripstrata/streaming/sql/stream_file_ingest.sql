SELECT file_name, count(*) AS stored_rows,
    count(*) - count(tpep_pickup_datetime) AS rows_without_pickup,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(DISTINCT tpep_pickup_datetime::DATE) AS pickup_dates
FROM trip_files
GROUP BY file_name
