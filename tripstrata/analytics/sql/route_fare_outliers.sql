WITH fares AS (
    SELECT id, pulocationid, dolocationid, fare_amount
    FROM silver_trips
    WHERE isfinite(fare_amount) AND fare_amount > 0
),
quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *,
    CASE
        WHEN fare_amount > q3 + 3 * greatest(q3 - q1, 1) + 0.005 THEN 'high'
        WHEN fare_amount < q1 - 3 * greatest(q3 - q1, 1) - 0.005 THEN 'low'
    END AS direction
FROM fares
JOIN quartiles USING (pulocationid, dolocationid)
WHERE direction IS NOT NULL
