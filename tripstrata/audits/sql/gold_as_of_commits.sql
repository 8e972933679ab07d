WITH ${timed_trips},
marks AS (
    SELECT DISTINCT last_processed_id AS as_of_id FROM load_checkpoints WHERE job_name = 'gold'
)
SELECT trip_date, as_of_id, (row_number() OVER so_far)::INTEGER AS version_no,
    count(*) AS added_trips, (sum(count(*)) OVER so_far)::BIGINT AS total_trips,
    sum(sum(total_amount)) OVER so_far AS total_revenue
FROM trips
ASOF JOIN marks ON id <= as_of_id
WHERE trip_date IS NOT NULL
GROUP BY trip_date, as_of_id
WINDOW so_far AS (PARTITION BY trip_date ORDER BY as_of_id)
