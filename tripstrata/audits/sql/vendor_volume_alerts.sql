WITH ${timed_trips},
counts AS (
    SELECT vendorid, trip_date, count(*) AS n
    FROM trips
    WHERE vendorid IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT vendorid,
        unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM counts
    GROUP BY vendorid
),
compared AS (
    SELECT vendorid, trip_date, coalesce(n, 0) AS trips,
        [lag(n, 7) OVER days, lag(n, 14) OVER days, lag(n, 21) OVER days, lag(n, 28) OVER days]
            AS past
    FROM calendar
    LEFT JOIN counts USING (vendorid, trip_date)
    WINDOW days AS (PARTITION BY vendorid ORDER BY trip_date)
)
SELECT vendorid, trip_date, trips, list_median(past) AS expected_trips,
    CASE WHEN trips < expected_trips / 2 THEN 'low'
        WHEN trips > expected_trips * 1.5 THEN 'high' END
        AS alert
FROM compared
WHERE list_count(past) = 4 AND alert IS NOT NULL
