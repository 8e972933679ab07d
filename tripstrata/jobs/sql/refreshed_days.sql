-- The figures of every date that a silver row above the gold position touches.
${stored_positions},
${timed_trips},
refreshed AS (
    SELECT trip_date, count(*) FILTER (id > (FROM gold_position)) AS new_rows, ${six_figures}
    FROM trips
    WHERE trip_date IS NOT NULL
    GROUP BY trip_date
    HAVING new_rows > 0
)
