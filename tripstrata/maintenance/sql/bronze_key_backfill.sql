WITH ${stored_positions}, ${ride_records},
keyless AS (
    SELECT id, json_data, row_number() OVER (PARTITION BY json_data ORDER BY id) AS nth
    FROM bronze_trips
    WHERE kafka_partition IS NULL OR kafka_offset IS NULL OR kafka_generation IS NULL
),
records AS (
    SELECT *, (FROM ride_generation) AS kafka_generation,
        row_number() OVER (PARTITION BY json_data ORDER BY kafka_partition, kafka_offset) AS nth
    FROM rides
),
held AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_generation, true AS is_held
    FROM bronze_trips
)
SELECT id, kafka_partition, kafka_offset, kafka_generation,
    CASE WHEN kafka_offset IS NULL THEN 'unmatched' WHEN is_held THEN 'duplicate' ELSE 'filled' END
        AS outcome
FROM keyless
LEFT JOIN records USING (json_data, nth)
LEFT JOIN held USING (kafka_partition, kafka_offset, kafka_generation)
