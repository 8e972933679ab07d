-- The log's trip records as text.
rides AS (
    SELECT log_partition AS kafka_partition, log_offset AS kafka_offset, log_timestamp,
        decode(log_value) AS json_data
    FROM trip_log
    WHERE topic = 'taxi-rides'
)
