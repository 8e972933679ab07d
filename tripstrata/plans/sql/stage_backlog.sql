WITH newest AS (
    FROM load_checkpoints QUALIFY commit_id = max(commit_id) OVER (PARTITION BY job_name)
),
sources AS (
    SELECT 'silver' AS job_name, id FROM bronze_trips
    UNION ALL SELECT 'gold', id FROM silver_trips
    UNION ALL VALUES ('silver', NULL), ('gold', NULL)
)
SELECT job_name, coalesce(last_processed_id, 0) AS last_processed_id, last_run, status,
    count(id) AS source_rows,
    coalesce(max(id), 0) AS max_id,
    count(*) FILTER (id > coalesce(last_processed_id, 0)) AS pending_rows,
    min(id) FILTER (id > coalesce(last_processed_id, 0)) AS first_pending_id
FROM sources
LEFT JOIN newest USING (job_name)
GROUP BY ALL
