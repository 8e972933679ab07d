WITH ${parsed_fares}
SELECT trip_id, fare, kafka_timestamp,
    CASE
        WHEN trip_id NOT IN (SELECT trip_id FROM lake_silver) THEN 'inserted'
        WHEN is_new THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (SELECT *, false AS is_new FROM lake_silver UNION ALL SELECT *, true FROM fares)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trip_id ORDER BY kafka_timestamp DESC, is_new DESC, fare DESC NULLS LAST
)
