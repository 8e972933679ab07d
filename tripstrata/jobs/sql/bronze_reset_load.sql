WITH ${stored_positions},
rides AS (
    SELECT log_partition AS kafka_partition, log_offset AS kafka_offset,
        decode(log_value) AS json_data
    FROM recreated_log
    WHERE topic = 'taxi-rides'
),
${unloaded_rides}
SELECT kafka_partition, position AS old_position, end_offset AS new_position,
    (FROM next_generation) AS kafka_generation,
    count(kafka_offset) AS appended_rows,
    coalesce(sum(strlen(json_data)), 0)::BIGINT AS appended_bytes
FROM ends
LEFT JOIN appended USING (kafka_partition)
GROUP BY kafka_partition, position, end_offset
