WITH ${stored_positions}, ${ride_records}, ${unloaded_rides},
keyless AS (
    SELECT json_data, count(*) AS copies
    FROM bronze_trips
    WHERE kafka_partition IS NULL OR kafka_offset IS NULL OR kafka_generation IS NULL
    GROUP BY json_data
),
committed AS (
    SELECT json_data, kafka_partition, kafka_offset, (FROM ride_generation) AS kafka_generation
    FROM rides
    JOIN ends USING (kafka_partition)
    LEFT JOIN keyless USING (json_data)
    QUALIFY kafka_offset < position AND NOT (FROM is_reset) AND coalesce(copies, 0)
        < row_number() OVER (PARTITION BY json_data ORDER BY kafka_partition, kafka_offset)
),
raw AS (
    FROM committed
    ANTI JOIN bronze_trips USING (kafka_partition, kafka_offset, kafka_generation)
    ANTI JOIN silver_trips USING (kafka_partition, kafka_offset, kafka_generation)
),
${parsed_trips},
orphans AS (
    SELECT kafka_partition, kafka_offset, ${trip_values} AS trip
    FROM silver_trips
    WHERE (kafka_partition IS NULL OR kafka_offset IS NULL OR kafka_generation IS NULL)
        AND NOT EXISTS (FROM bronze_trips b WHERE b.id = bronze_id)
)
SELECT json_data, kafka_partition, kafka_offset, kafka_generation
FROM (SELECT *, ${trip_values} AS trip FROM parsed) p
WHERE NOT EXISTS (
    FROM orphans o
    WHERE o.trip IS NOT DISTINCT FROM p.trip AND (
        o.kafka_partition IS NULL OR o.kafka_offset IS NULL
        OR o.kafka_partition = p.kafka_partition AND o.kafka_offset = p.kafka_offset
    )
)
