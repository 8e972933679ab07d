-- Where each job stands according to its newest commit.
bronze_positions AS (
    SELECT topic, kafka_partition, coalesce(last_processed_offset, 0) AS stored_offset,
        coalesce(kafka_generation, 1) AS generation
    FROM load_checkpoints
    WHERE job_name = 'bronze' AND topic IS NOT NULL AND kafka_partition IS NOT NULL
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY topic, kafka_partition)
),
ride_positions AS (
    SELECT kafka_partition, stored_offset FROM bronze_positions WHERE topic = 'taxi-rides'
),
ride_generation AS (
    SELECT coalesce(max(generation), 1) FROM bronze_positions WHERE topic = 'taxi-rides'
),
silver_position AS (
    SELECT coalesce(arg_max_null(last_processed_id, commit_id), 0)
    FROM load_checkpoints
    WHERE job_name = 'silver'
),
gold_position AS (
    SELECT coalesce(arg_max_null(last_processed_id, commit_id), 0)
    FROM load_checkpoints
    WHERE job_name = 'gold'
)
