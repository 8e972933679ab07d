WITH ${stored_positions},
judged AS (
    SELECT b.id, count(s.id) AS copies,
        CASE
            WHEN copies > 1 THEN 'doubled'
            WHEN copies = 0 AND b.id <= (FROM silver_position) THEN 'lost'
            WHEN copies = 1 AND b.id > (FROM silver_position) THEN 'uncommitted'
        END AS finding
    FROM bronze_trips b
    LEFT JOIN silver_trips s ON s.bronze_id = b.id
    GROUP BY b.id
),
runs AS (
    SELECT *, row_number() OVER (ORDER BY id)
        - row_number() OVER (PARTITION BY finding ORDER BY id) AS run
    FROM judged
)
SELECT min(id) AS first_id, max(id) AS last_id, finding, count(*) AS bronze_rows,
    sum(copies)::BIGINT AS silver_rows
FROM runs
WHERE finding IS NOT NULL
GROUP BY finding, run
