WITH monthly AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, pulocationid,
        dolocationid,
        count(*) AS trips, avg(fare_amount) FILTER (isfinite(fare_amount)) AS average_fare
    FROM silver_trips
    WHERE month_start IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
    (row_number() OVER (month ORDER BY trips DESC, pulocationid, dolocationid))::INTEGER
        AS route_rank,
    pulocationid, dolocationid, trips, trips / sum(trips) OVER month AS trip_share, average_fare
FROM monthly
WINDOW month AS (PARTITION BY month_start)
QUALIFY route_rank <= 20
