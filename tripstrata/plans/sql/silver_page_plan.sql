WITH ${stored_positions},
backlog AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS place,
        coalesce(lag(id) OVER (ORDER BY id), (FROM silver_position)) AS previous_id
    FROM bronze_trips
    WHERE id > (FROM silver_position)
)
SELECT page_size, place // page_size + 1 AS page_no, min(previous_id) AS after_id,
    min(id) AS first_id, max(id) AS last_id, count(*) AS page_rows
FROM (SELECT *, unnest([50000, 1000]) AS page_size FROM backlog)
GROUP BY ALL
