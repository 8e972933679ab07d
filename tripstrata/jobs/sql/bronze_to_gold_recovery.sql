WITH ${parsed_rides}
SELECT tpep_pickup_datetime::DATE AS trip_date, count(*) AS bronze_rows, count(*) AS silver_rows,
    CASE WHEN trip_date IS NOT NULL THEN count(*) END AS gold_trips,
    CASE WHEN trip_date IS NOT NULL THEN sum(total_amount) END AS gold_revenue
FROM parsed
GROUP BY trip_date
