WITH ${stored_positions}, ${ride_records},
altered AS (
    SELECT id AS bronze_id, r.json_data
    FROM bronze_trips b JOIN rides r USING (kafka_partition, kafka_offset)
    WHERE kafka_generation = (FROM ride_generation)
        AND r.json_data IS NOT NULL AND r.json_data IS DISTINCT FROM b.json_data
),
-- One row for each silver row that is parsed anew: the loaded ones and the corrected ones.
raw AS (
    SELECT b.id AS bronze_id, coalesce(a.json_data, b.json_data) AS json_data
    FROM bronze_trips b LEFT JOIN altered a ON a.bronze_id = b.id
    WHERE b.id > (FROM silver_position) AND NOT EXISTS (FROM silver_trips s WHERE s.bronze_id = b.id)
    UNION ALL
    SELECT bronze_id, json_data FROM silver_trips JOIN altered USING (bronze_id)
),
${parsed_trips},
trips AS (
    SELECT bronze_id, tpep_pickup_datetime::DATE AS trip_date, total_amount
    FROM (FROM parsed UNION ALL BY NAME FROM silver_trips ANTI JOIN altered USING (bronze_id))
),
traced AS (
    SELECT bronze_id, json_data, count(trips.bronze_id) AS silver_rows,
        max(trip_date) AS trip_date, max(total_amount) AS total_amount
    FROM altered LEFT JOIN trips USING (bronze_id)
    GROUP BY bronze_id, json_data
)
SELECT *
FROM traced
LEFT JOIN (
    SELECT trip_date, count(*) AS gold_trips, sum(total_amount) AS gold_revenue
    FROM trips
    GROUP BY trip_date
) USING (trip_date)
