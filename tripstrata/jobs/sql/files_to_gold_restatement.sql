SELECT tpep_pickup_datetime::DATE AS trip_date, ${six_figures}, max(file_name) AS newest_file
FROM (
    FROM trip_files
    QUALIFY file_name
        = max(file_name) OVER (PARTITION BY regexp_replace(file_name, '^[0-9]{8}_[0-9]{6}_', ''))
)
WHERE trip_date IS NOT NULL
GROUP BY trip_date
