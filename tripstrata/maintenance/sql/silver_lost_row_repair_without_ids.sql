WITH ${stored_positions},
raw AS (
    SELECT *
    FROM bronze_trips b
    ANTI JOIN silver_trips USING (kafka_partition, kafka_offset, kafka_generation)
    WHERE id <= (FROM silver_position) AND NOT EXISTS (FROM silver_trips WHERE bronze_id = b.id)
),
${parsed_trips}
SELECT * EXCLUDE (id, json_data, content), id AS bronze_id
FROM (SELECT *, row(kafka_partition, kafka_offset, ${trip_values}) AS content FROM parsed) p
ANTI JOIN (
    SELECT row(kafka_partition, kafka_offset, ${trip_values}) AS content
    FROM silver_trips
    WHERE bronze_id IS NULL
) adopted ON p.content IS NOT DISTINCT FROM adopted.content
