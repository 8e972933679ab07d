WITH RECURSIVE ${stored_positions},
pages(page_no, after_id, last_id) AS (
    SELECT 0::BIGINT, NULL::BIGINT, (FROM gold_position)
    UNION ALL
    SELECT page_no + 1, start, (SELECT max(id) FROM silver_trips WHERE id <= start + 50000)
    FROM (
        SELECT page_no, if(next_id > last_id + 50000, next_id - 1, last_id) AS start
        FROM (SELECT *, (SELECT min(id) FROM silver_trips WHERE id > last_id) AS next_id FROM pages)
        WHERE next_id IS NOT NULL
    )
)
SELECT page_no, after_id, last_id, count(*) AS page_rows,
    count(DISTINCT tpep_pickup_datetime::DATE) AS affected_dates
FROM pages
JOIN silver_trips ON id > after_id AND id <= last_id
GROUP BY ALL
