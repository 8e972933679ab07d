WITH raw AS (FROM bronze_trips),
${payload_entries}
SELECT id, kafka_partition, kafka_offset, kafka_generation, json_data,
    CASE
        WHEN json_data IS NULL OR regexp_full_match(json_data, '[ \t\r\n]*') THEN 'empty'
        WHEN json_data NOT IN (FROM objects) THEN 'malformed'
        WHEN type IS NULL OR type = 'NULL' THEN 'no_pickup'
        ELSE 'bad_pickup'
    END AS reason
FROM raw
LEFT JOIN (FROM entries WHERE key = 'tpep_pickup_datetime') USING (json_data)
WHERE as_time IS NULL
