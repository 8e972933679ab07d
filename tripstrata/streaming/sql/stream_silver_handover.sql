WITH ${stored_positions}, ${parsed_rides}
SELECT kafka_partition, kafka_offset, (FROM ride_generation) AS kafka_generation,
    parsed.* EXCLUDE (kafka_partition, kafka_offset, log_timestamp, json_data)
FROM parsed
LEFT JOIN ride_positions USING (kafka_partition)
WHERE kafka_offset >= coalesce(stored_offset, 0)
