SELECT zone_id, isodow(time)::INTEGER AS weekday, hour(time)::INTEGER AS hour_of_day,
    count(*) FILTER (change < 0) AS pickups, count(*) FILTER (change > 0) AS dropoffs,
    sum(change)::BIGINT AS net_inflow
FROM (
    SELECT pulocationid AS zone_id, tpep_pickup_datetime AS time, -1 AS change FROM silver_trips
    UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 1 FROM silver_trips
)
WHERE zone_id IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
