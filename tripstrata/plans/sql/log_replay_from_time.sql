WITH ${ride_records}
SELECT kafka_partition, kafka_offset, log_timestamp AS kafka_timestamp, json_data
FROM rides
QUALIFY kafka_offset
    >= min(kafka_offset) FILTER (log_timestamp >= '2024-05-25') OVER (PARTITION BY kafka_partition)
