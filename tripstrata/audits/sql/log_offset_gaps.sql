SELECT topic, log_partition, lag(log_offset) OVER feed + 1 AS gap_start, log_offset - 1 AS gap_end,
    log_offset - gap_start AS missing_offsets,
    lag(log_timestamp) OVER feed AS time_before, log_timestamp AS time_after
FROM trip_log
WINDOW feed AS (PARTITION BY topic, log_partition ORDER BY log_offset)
QUALIFY missing_offsets > 0
