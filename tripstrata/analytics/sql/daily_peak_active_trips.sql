WITH ${timed_trips},
changes AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime, tpep_dropoff_datetime::DATE])
        AS time,
        unnest([1, -1, 0]) AS change
    FROM trips
    WHERE seconds > 0 AND seconds <= 86400
),
loads AS (SELECT time, sum(sum(change)) OVER (ORDER BY time) AS active FROM changes GROUP BY time)
SELECT time::DATE AS service_date, max(active)::BIGINT AS peak_trips,
    first(time ORDER BY active DESC, time) AS peak_time
FROM loads
WHERE active > 0
GROUP BY ALL
