WITH ${stored_positions}, ${timed_trips},
covered AS (
    SELECT trip_date, count(*) AS n, sum(total_amount) AS revenue
    FROM trips
    WHERE trip_date IS NOT NULL AND id <= (FROM gold_position)
    GROUP BY trip_date
)
SELECT trip_date, coalesce(n, 0) AS silver_trips, revenue AS silver_revenue,
    total_trips AS gold_trips, total_revenue AS gold_revenue,
    CASE
        WHEN gold_days.trip_date IS NULL THEN 'missing'
        WHEN n IS NULL THEN 'orphan'
        WHEN n IS DISTINCT FROM total_trips THEN 'count_differs'
        WHEN revenue IS NOT DISTINCT FROM total_revenue THEN 'equal'
        WHEN abs(revenue - total_revenue) <= 0.005 THEN 'equal'
        ELSE 'revenue_differs'
    END AS finding
FROM covered
FULL JOIN gold_days USING (trip_date)
