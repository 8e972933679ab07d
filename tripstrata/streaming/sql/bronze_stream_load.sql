WITH ${ride_records}
SELECT json_data, kafka_partition, kafka_offset, 1 AS kafka_generation FROM rides
