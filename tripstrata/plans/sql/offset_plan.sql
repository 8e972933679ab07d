WITH ${stored_positions},
partitions AS (
    SELECT topic, kafka_partition, coalesce(max(stored_offset), 0) AS position,
        max(generation) AS generation, min(log_offset) AS first_offset,
        coalesce(max(log_offset) + 1, 0) AS end_offset
    FROM (SELECT *, log_partition AS kafka_partition FROM trip_log)
    FULL JOIN bronze_positions USING (topic, kafka_partition)
    GROUP BY topic, kafka_partition
),
topics AS (
    SELECT topic, bool_or(position > 0 AND position > end_offset) AS is_reset,
        coalesce(max(generation), 1) + is_reset::INTEGER AS kafka_generation
    FROM partitions
    GROUP BY topic
)
SELECT p.topic, kafka_partition, position AS stored_offset, end_offset, is_reset, kafka_generation,
    min(log_offset) FILTER (is_reset OR log_offset >= position) AS start_offset,
    count(log_offset) FILTER (is_reset OR log_offset >= position) AS pending_records,
    if(NOT is_reset AND position > 0 AND first_offset > position, first_offset - position, 0)
        AS expired_offsets
FROM partitions p
JOIN topics USING (topic)
LEFT JOIN trip_log l ON l.topic = p.topic AND log_partition = kafka_partition
GROUP BY ALL
