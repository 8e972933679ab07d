WITH cells AS (
    FROM (
        SELECT id IS NOT NULL AS is_row, COLUMNS(* EXCLUDE (
            id, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
            kafka_partition, kafka_offset, kafka_generation, bronze_id
        ))::DOUBLE
        -- The blank row lists every column even if silver is empty.
        FROM (FROM silver_trips UNION ALL BY NAME SELECT NULL::BIGINT AS id)
    )
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT column_name, count(*) FILTER (is_row AND raw IS NULL) AS null_rows,
    count(raw) - count(value) AS non_finite_rows, count(value) AS finite_rows,
    count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM (SELECT *, if(isfinite(raw), raw, NULL) AS value FROM cells)
GROUP BY column_name
