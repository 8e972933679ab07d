WITH ${parsed_rides}
SELECT pulocationid,
    time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS pickups,
    coalesce(sum(passenger_count) FILTER (isfinite(passenger_count)), 0) AS passengers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM parsed)
WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY pulocationid, window_start
