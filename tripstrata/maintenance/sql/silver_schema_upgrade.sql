WITH raw AS (FROM bronze_trips),
${parsed_trips},
added AS (
    SELECT json_data,
        max(as_int) FILTER (key = 'vendorid') AS new_vendor,
        max(as_double) FILTER (key = 'airport_fee') AS new_fee,
        max(as_double) FILTER (key = 'zone_fee') AS zone_fee
    FROM entries
    GROUP BY json_data
)
SELECT id AS bronze_id, tpep_pickup_datetime::DATE AS trip_date,
    coalesce(p.vendorid, new_vendor) AS vendorid, coalesce(p.airport_fee, new_fee) AS airport_fee,
    zone_fee,
    (p.vendorid IS NULL AND new_vendor IS NOT NULL)::INTEGER
        + (p.airport_fee IS NULL AND new_fee IS NOT NULL)::INTEGER
        + (zone_fee IS NOT NULL)::INTEGER AS gained_fields
FROM parsed p
JOIN added USING (json_data)
WHERE gained_fields > 0
