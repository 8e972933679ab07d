WITH ${timed_trips}
SELECT trip_date, ${six_figures}
FROM trips
WHERE trip_date IS NOT NULL
GROUP BY trip_date
