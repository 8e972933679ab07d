SELECT topic, log_partition, min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset,
    count(*) AS records, count(*) - count(log_value) AS null_values,
    coalesce(sum(octet_length(log_value)), 0)::BIGINT AS value_bytes,
    min(log_timestamp) AS oldest_time, max(log_timestamp) AS newest_time
FROM trip_log
GROUP BY ALL
