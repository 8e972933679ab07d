-- The lake's raw messages that name a trip.
raw AS (SELECT kafka_value AS json_data, kafka_timestamp FROM lake_bronze),
${payload_entries},
fares AS (
    SELECT trip_id, fare, kafka_timestamp
    FROM raw
    JOIN (
        SELECT json_data,
            max(as_int) FILTER (key = 'trip_id') AS trip_id,
            max(as_double) FILTER (key = 'fare') AS fare
        FROM entries
        GROUP BY json_data
    ) USING (json_data)
    WHERE trip_id IS NOT NULL
)
