WITH raw AS (FROM bronze_trips), ${payload_entries}, ${declared_keys}
SELECT key AS json_key,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    kind IS NOT NULL AS is_declared, count(*) AS payloads, min(id) AS first_id, max(id) AS last_id
FROM raw
JOIN entries USING (json_data)
LEFT JOIN declared USING (key)
GROUP BY ALL
