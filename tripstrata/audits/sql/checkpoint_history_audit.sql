WITH commits AS (
    SELECT commit_id, job_name, coalesce(lag(last_processed_id) OVER job, 0) AS from_id,
        coalesce(last_processed_id, 0) AS to_id,
        (epoch_us(last_run) - epoch_us(lag(last_run) OVER job)) / 1e6 AS wait_seconds
    FROM load_checkpoints
    WHERE job_name IN ('silver', 'gold')
    WINDOW job AS (PARTITION BY job_name ORDER BY commit_id)
),
sources AS (
    SELECT 'silver' AS job, id FROM bronze_trips UNION ALL SELECT 'gold', id FROM silver_trips
)
SELECT commit_id, job_name, from_id, to_id,
    CASE sign(to_id - from_id) WHEN 1 THEN 'forward' WHEN 0 THEN 'none' ELSE 'back' END AS movement,
    (
        SELECT count(*) FROM sources
        WHERE job = job_name AND id > least(from_id, to_id) AND id <= greatest(from_id, to_id)
    ) AS covered_rows,
    wait_seconds
FROM commits
