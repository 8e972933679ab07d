WITH ${stored_positions},
target AS (
    SELECT least(coalesce(arg_max_null(last_processed_id, commit_id), 0), (FROM silver_position))
    FROM load_checkpoints
    WHERE job_name = 'silver' AND last_run <= TIMESTAMP '2024-04-09 02:00:00'
),
trips AS (
    SELECT *, tpep_pickup_datetime::DATE AS trip_date,
        EXISTS (FROM bronze_trips b WHERE b.id = bronze_id AND b.id > (FROM target)) AS is_undone
    FROM silver_trips
)
SELECT *
FROM (
    SELECT trip_date, count(*) AS deleted_rows, (FROM target) AS silver_position
    FROM trips
    WHERE is_undone
    GROUP BY trip_date
)
LEFT JOIN (SELECT trip_date, ${six_figures} FROM trips WHERE NOT is_undone GROUP BY trip_date)
    USING (trip_date)
