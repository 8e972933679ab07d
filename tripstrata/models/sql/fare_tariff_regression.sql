WITH ${timed_trips},
metered AS (
    SELECT vendorid, trip_distance AS miles, seconds / 60 AS minutes, fare_amount AS fare
    FROM trips
    WHERE ratecodeid = 1 AND miles > 0 AND miles <= 100 AND fare > 0 AND fare <= 500
        AND seconds BETWEEN 60 AND 10800
        -- A Parquet scan may let NaN pass a range that all other values in the file lie in.
        AND isfinite(miles) AND isfinite(fare)
),
fits AS (
    SELECT vendorid, var_pop(miles) AS xx, var_pop(minutes) AS tt, covar_pop(miles, minutes) AS xt,
        covar_pop(miles, fare) AS xy, covar_pop(minutes, fare) AS ty,
        if(xx * tt - xt * xt > 1e-12 * xx * tt, xx * tt - xt * xt, NULL) AS determinant,
        (xy * tt - ty * xt) / determinant AS per_mile,
        (ty * xx - xy * xt) / determinant AS per_minute,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
    FROM metered
    GROUP BY vendorid
)
SELECT vendorid, count(*) AS trips, base_fare, per_mile, per_minute,
    sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM metered
JOIN fits USING (vendorid)
GROUP BY ALL
HAVING count(*) >= 20
