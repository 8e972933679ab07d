WITH ${timed_trips}
SELECT CASE WHEN grouping(week) = 0 THEN 'week' WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END
        AS grain,
    coalesce(week, month)::DATE AS period_start, grouping(vendorid) = 1 AS all_vendors, vendorid,
    ${six_figures}
FROM (
    SELECT *, date_trunc('week', trip_date) AS week, date_trunc('month', trip_date) AS month
    FROM trips
    WHERE trip_date IS NOT NULL
)
GROUP BY GROUPING SETS ((week), (month), ()), ROLLUP (vendorid)
HAVING total_trips > 0
