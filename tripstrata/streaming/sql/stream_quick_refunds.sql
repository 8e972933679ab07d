WITH ${parsed_rides}
SELECT c.kafka_partition AS charge_partition, c.kafka_offset AS charge_offset,
    r.kafka_partition AS refund_partition, r.kafka_offset AS refund_offset,
    c.total_amount AS amount,
    (epoch_us(r.log_timestamp) - epoch_us(c.log_timestamp)) / 1e6 AS delay_seconds
FROM parsed c
JOIN parsed r USING (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
WHERE isfinite(c.total_amount) AND c.total_amount > 0 AND r.total_amount = -c.total_amount
    AND delay_seconds BETWEEN 0 AND 3600
