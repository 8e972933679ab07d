-- From `rides`: each partition's end, and the records that a bronze load appends.
ends AS (
    SELECT kafka_partition, coalesce(stored_offset, 0) AS position,
        coalesce(end_offset, 0) AS end_offset
    FROM ride_positions
    FULL JOIN (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM rides GROUP BY ALL)
        USING (kafka_partition)
),
is_reset AS (SELECT coalesce(bool_or(position > 0 AND position > end_offset), false) FROM ends),
next_generation AS (SELECT (FROM ride_generation) + (FROM is_reset)::INTEGER),
appended AS (
    SELECT *
    FROM (
        SELECT json_data, kafka_partition, kafka_offset, (FROM next_generation) AS kafka_generation
        FROM rides
        JOIN ends USING (kafka_partition)
        WHERE (FROM is_reset) OR kafka_offset >= position
    )
    ANTI JOIN bronze_trips USING (kafka_partition, kafka_offset, kafka_generation)
)
