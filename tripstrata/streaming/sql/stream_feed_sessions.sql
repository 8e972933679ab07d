WITH pauses AS (
    SELECT *, (epoch_us(log_timestamp) - epoch_us(lag(log_timestamp) OVER feed)) / 1e6 AS pause
    FROM trip_log
    WINDOW feed AS (PARTITION BY topic, log_partition ORDER BY log_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY topic, log_partition ORDER BY log_timestamp) AS session
    FROM pauses
)
SELECT topic, log_partition, min(log_timestamp) AS session_start, max(log_timestamp) AS session_end,
    count(*) AS records, min(log_offset) AS min_offset, max(log_offset) AS max_offset,
    max(pause) FILTER (pause > 1800) AS silence_seconds
FROM numbered
GROUP BY topic, log_partition, session
