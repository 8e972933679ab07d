-- From `raw`: the payloads that are JSON objects, and the last value of each of their keys.
objects AS (
    SELECT DISTINCT json_data
    FROM raw
    WHERE CASE WHEN json_valid(json_data) THEN json_type(json_data) = 'OBJECT' END
),
entries AS (
    SELECT json_data, entry.key, entry.type, entry.value ->> '$$' AS as_text,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(as_text AS INTEGER) END
            AS as_int,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR as_text IN ('NaN', 'Infinity', '-Infinity')
            THEN TRY_CAST(as_text AS DOUBLE) END AS as_double,
        CASE WHEN regexp_full_match(as_text,
            '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?')
            THEN TRY_CAST(as_text AS TIMESTAMP) END AS as_time
    FROM objects, json_each(json_data) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY json_data, entry.key)
)
