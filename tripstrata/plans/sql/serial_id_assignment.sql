SELECT batch_no, log_partition AS kafka_partition, log_offset AS kafka_offset,
    (SELECT coalesce(max(id), 0) FROM bronze_trips)
        + row_number() OVER (ORDER BY batch_no, log_partition, log_offset) AS id
FROM (SELECT 1 AS batch_no, * FROM trip_log UNION ALL SELECT 2, * FROM recreated_log)
WHERE topic = 'taxi-rides'
