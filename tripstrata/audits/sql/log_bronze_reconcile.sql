WITH ${stored_positions}, ${ride_records}
SELECT kafka_partition, kafka_offset,
    CASE
        WHEN count(id) = 0 THEN if(kafka_offset < coalesce(stored_offset, 0), 'missing', NULL)
        WHEN bool_or(b.json_data IS DISTINCT FROM rides.json_data) THEN 'altered'
        WHEN count(id) > 1 THEN 'doubled'
        WHEN kafka_offset >= coalesce(stored_offset, 0) THEN 'uncommitted'
    END AS finding,
    count(id) AS copies, min(id) AS first_bronze_id
FROM rides
LEFT JOIN ride_positions USING (kafka_partition)
LEFT JOIN (FROM bronze_trips WHERE kafka_generation = (FROM ride_generation)) b
    USING (kafka_partition, kafka_offset)
GROUP BY kafka_partition, kafka_offset, stored_offset
HAVING finding IS NOT NULL
