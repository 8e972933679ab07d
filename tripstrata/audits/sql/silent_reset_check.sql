WITH ${stored_positions},
records AS (
    SELECT source_table, log_partition, log_offset, count(id) > 0 AS is_compared,
        is_compared AND bool_and(encode(json_data) IS DISTINCT FROM log_value) AS differs
    FROM (
        SELECT 'trip_log' AS source_table, * FROM trip_log
        UNION ALL SELECT 'recreated_log', * FROM recreated_log
    )
    LEFT JOIN (FROM bronze_trips WHERE kafka_generation = (FROM ride_generation))
        ON kafka_partition = log_partition AND kafka_offset = log_offset
    WHERE topic = 'taxi-rides'
    GROUP BY source_table, log_partition, log_offset
)
SELECT *, sum(differing) OVER source > sum(compared) OVER source / 2 AS is_suspect
FROM (
    SELECT source_table, log_partition AS kafka_partition,
        count(*) FILTER (is_compared) AS compared,
        count(*) FILTER (differs) AS differing,
        min(log_offset) FILTER (differs) AS first_differing_offset
    FROM records
    GROUP BY ALL
)
WINDOW source AS (PARTITION BY source_table)
