SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies,
    count(DISTINCT log_key) AS log_keys, count(*) - count(log_key) AS keyless_rows,
    strlen(json_data) AS payload_bytes
FROM (
    SELECT *, kafka_generation || '/' || kafka_partition || '/' || kafka_offset AS log_key
    FROM bronze_trips
    WHERE json_data IS NOT NULL
)
GROUP BY json_data
HAVING copies > 1
