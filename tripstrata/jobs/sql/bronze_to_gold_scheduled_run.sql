WITH ${stored_positions}, ${ride_records}, ${unloaded_rides},
raw AS (
    SELECT json_data FROM appended
    UNION ALL
    SELECT json_data FROM bronze_trips b
    WHERE id > (FROM silver_position) AND NOT EXISTS (FROM silver_trips WHERE bronze_id = b.id)
),
${parsed_trips},
refreshed AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date, ${six_figures}
    FROM (
        SELECT *, true AS is_new FROM parsed
        UNION ALL BY NAME
        SELECT *, id > (FROM gold_position) AS is_new FROM silver_trips
    )
    WHERE trip_date IS NOT NULL
    GROUP BY trip_date
    HAVING bool_or(is_new)
)
SELECT * FROM refreshed
UNION ALL
SELECT * FROM gold_days ANTI JOIN refreshed USING (trip_date)
