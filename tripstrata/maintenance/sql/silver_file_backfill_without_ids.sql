SELECT *
FROM trip_files f
WHERE tpep_pickup_datetime IS NOT NULL AND NOT EXISTS (
    FROM silver_trips s
    WHERE s.tpep_pickup_datetime = f.tpep_pickup_datetime
        AND s.tpep_dropoff_datetime IS NOT DISTINCT FROM f.tpep_dropoff_datetime
        AND s.vendorid IS NOT DISTINCT FROM f.vendorid
        AND s.pulocationid IS NOT DISTINCT FROM f.pulocationid
        AND s.dolocationid IS NOT DISTINCT FROM f.dolocationid
        AND s.total_amount IS NOT DISTINCT FROM f.total_amount
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        total_amount
    ORDER BY file_name DESC, file_row DESC
)
