WITH ${timed_trips},
days AS (
    SELECT pulocationid, trip_date, count(*) AS trips,
        coalesce(sum(total_amount) FILTER (isfinite(total_amount) AND total_amount > 0), 0)
            AS revenue
    FROM trips
    WHERE pulocationid IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.*,
    (sum(e.trips) FILTER (d.trip_date - e.trip_date < 7))::BIGINT AS trips_7d,
    sum(e.revenue) FILTER (d.trip_date - e.trip_date < 7) AS revenue_7d,
    coalesce(max(e.trips) FILTER (d.trip_date - e.trip_date = 7), 0) AS trips_week_before,
    sum(e.revenue) FILTER (e.trip_date >= date_trunc('month', d.trip_date)) AS revenue_month_to_date
FROM days d
JOIN days e ON e.pulocationid = d.pulocationid AND e.trip_date <= d.trip_date
GROUP BY ALL
