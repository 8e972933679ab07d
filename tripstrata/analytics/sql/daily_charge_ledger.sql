WITH ${timed_trips}
SELECT trip_date, payment_type, charge,
    count(*) FILTER (amount > 0) AS charged_trips, sum(greatest(amount, 0)) AS charged_amount,
    count(*) FILTER (amount < 0) AS refunded_trips, sum(greatest(-amount, 0)) AS refunded_amount
FROM trips
UNPIVOT (amount FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee
))
WHERE trip_date IS NOT NULL AND isfinite(amount) AND amount != 0
GROUP BY ALL
