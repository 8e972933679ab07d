WITH ${parsed_rides},
arrivals AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date,
        (log_timestamp::DATE - tpep_pickup_datetime::DATE)::INTEGER AS days_late,
        count(*) AS records
    FROM parsed
    WHERE trip_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(records) OVER (PARTITION BY trip_date ORDER BY days_late))::BIGINT AS records_so_far,
    records_so_far / sum(records) OVER (PARTITION BY trip_date) AS share_complete
FROM arrivals
