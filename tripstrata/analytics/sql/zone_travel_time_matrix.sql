WITH RECURSIVE ${timed_trips},
legs AS (
    SELECT pulocationid AS from_zone, dolocationid AS to_zone,
        floor(list(seconds ORDER BY seconds)[(count(*) + 1) // 2])::BIGINT AS direct_seconds
    FROM trips
    WHERE pulocationid != dolocationid AND seconds BETWEEN 60 AND 10800
    GROUP BY ALL
    HAVING count(*) >= 3
),
paths(from_zone, to_zone, best_seconds) USING KEY (from_zone, to_zone) AS (
    FROM legs
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT p.from_zone, l.to_zone, min(best_seconds + direct_seconds) AS seconds
        FROM paths p
        JOIN legs l ON l.from_zone = p.to_zone AND l.to_zone != p.from_zone
        GROUP BY ALL
    ) longer
    LEFT JOIN recurring.paths known USING (from_zone, to_zone)
    WHERE (known.best_seconds <= seconds) IS NOT TRUE
)
SELECT * FROM paths LEFT JOIN legs USING (from_zone, to_zone)
