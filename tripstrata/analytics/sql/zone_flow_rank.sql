WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS trips
    FROM silver_trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
),
zones AS (
    SELECT zone_id, sum(leaving)::BIGINT AS trips_out, sum(arriving)::BIGINT AS trips_in,
        count(*) OVER () AS n
    FROM (
        SELECT pulocationid AS zone_id, trips AS leaving, 0 AS arriving FROM flows
        UNION ALL SELECT dolocationid, 0, trips FROM flows
    )
    GROUP BY zone_id
),
shares AS (
    SELECT a.zone_id AS source, b.zone_id AS target, a.n,
        if(a.trips_out = 0, 1 / a.n, coalesce(trips, 0) / a.trips_out) AS share
    FROM zones a
    JOIN zones b USING (n)
    LEFT JOIN flows ON pulocationid = a.zone_id AND dolocationid = b.zone_id
),
scores(step, zone_id, score) AS (
    SELECT 0, zone_id, 1 / n FROM zones
    UNION ALL
    SELECT step + 1, target, 0.15 / n + 0.85 * sum(score * share)
    FROM scores
    JOIN shares ON source = zone_id
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT zone_id, score, trips_out, trips_in FROM scores JOIN zones USING (zone_id) WHERE step = 20
