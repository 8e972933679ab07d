SELECT decode(log_key) AS kafka_key, decode(log_value) AS kafka_value,
    log_timestamp AS kafka_timestamp
FROM trip_log
WHERE topic = 'taxi-fares'
