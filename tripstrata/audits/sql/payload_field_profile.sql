WITH raw AS (FROM bronze_trips), ${payload_entries}, ${declared_keys},
readable AS (SELECT count(*) FROM raw JOIN objects USING (json_data)),
found AS (
    SELECT key,
        CASE
            WHEN type = 'NULL' THEN 'explicit_null'
            WHEN kind = 'int' AND as_int IS NULL THEN 'invalid'
            WHEN kind = 'time' AND as_time IS NULL THEN 'invalid'
            WHEN kind = 'double' AND as_double IS NULL THEN 'invalid'
            WHEN kind = 'double' AND NOT isfinite(as_double) THEN 'non_finite'
            ELSE 'valid'
        END AS outcome
    FROM raw
    JOIN entries USING (json_data)
    JOIN declared USING (key)
)
SELECT key AS field_name, (SELECT count(*) FROM raw) - (FROM readable) AS unreadable,
    (FROM readable) - count(outcome) AS absent,
    count(*) FILTER (outcome = 'explicit_null') AS explicit_null,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'non_finite') AS non_finite,
    count(*) FILTER (outcome = 'valid') AS valid
FROM declared
LEFT JOIN found USING (key)
GROUP BY key
