WITH ${stored_positions},
judged AS (
    SELECT *, id <= (FROM silver_position) AND EXISTS (FROM silver_trips WHERE bronze_id = b.id)
        AND (
            kafka_partition IS NULL OR kafka_offset IS NULL OR kafka_generation IS NULL
            OR (kafka_generation, kafka_offset)
                < ((FROM ride_generation), coalesce(stored_offset, 0))
        ) AS is_archived
    FROM bronze_trips b
    LEFT JOIN ride_positions USING (kafka_partition)
)
SELECT kafka_generation, kafka_partition,
    count(*) FILTER (is_archived) AS archived_rows,
    count(*) FILTER (NOT is_archived) AS kept_rows,
    coalesce(sum(strlen(json_data)) FILTER (is_archived), 0)::BIGINT AS archived_bytes,
    min(id) FILTER (NOT is_archived) AS first_kept_id
FROM judged
GROUP BY ALL
