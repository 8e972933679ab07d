WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other
    FROM silver_trips a
    JOIN silver_trips b USING (vendorid, pulocationid, dolocationid, trip_distance, total_amount)
    WHERE a.id != b.id AND isfinite(trip_distance) AND isfinite(total_amount)
        AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 30000000
        AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 30000000
),
reached(id, other) AS (
    FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
