WITH ${timed_trips},
payments AS (
    SELECT *, abs(total_amount) AS amount, row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, total_amount
        ORDER BY id
    ) AS nth
    FROM trips
    WHERE isfinite(total_amount)
)
SELECT r.id AS refund_id, c.id AS charge_id, r.trip_date, amount AS refunded_amount
FROM (FROM payments WHERE total_amount < 0) r
LEFT JOIN (FROM payments WHERE total_amount > 0) c USING (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount, nth
)
