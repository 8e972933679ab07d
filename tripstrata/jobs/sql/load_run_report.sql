WITH ${stored_positions}, ${ride_records}, ${unloaded_rides},
waiting AS (
    SELECT json_data, false AS is_held FROM appended
    UNION ALL
    SELECT json_data, EXISTS (FROM silver_trips WHERE bronze_id = b.id)
    FROM bronze_trips b
    WHERE id > (FROM silver_position)
),
raw AS (SELECT json_data FROM waiting WHERE NOT is_held),
${parsed_trips},
pickups AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date FROM parsed
    UNION ALL
    SELECT tpep_pickup_datetime::DATE FROM silver_trips WHERE id > (FROM gold_position)
),
partitions AS (
    SELECT kafka_partition,
        count(kafka_offset) FILTER ((FROM is_reset) OR kafka_offset >= position) AS received,
        (SELECT count(*) FROM appended a WHERE a.kafka_partition = ends.kafka_partition) AS written,
        CASE WHEN NOT (FROM is_reset) AND position > 0
            THEN greatest(min(kafka_offset) - position, 0) ELSE 0 END AS expired
    FROM ends LEFT JOIN rides USING (kafka_partition)
    GROUP BY kafka_partition, position
)
SELECT 'bronze' AS job_name, kafka_partition, received AS received_rows,
    received - written AS skipped_rows, written AS written_rows, expired AS expired_offsets
FROM partitions
UNION ALL
SELECT 'silver', NULL, count(*), count(*) FILTER (is_held), count(*) FILTER (NOT is_held), 0
FROM waiting
UNION ALL
SELECT 'gold', NULL, count(*), count(*) - count(trip_date), count(DISTINCT trip_date), 0
FROM pickups
