WITH ${timed_trips}
SELECT pulocationid, dolocationid, count(*) AS trips, quantile_cont(seconds, 0.5) AS p50_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds, quantile_cont(seconds, 0.99) AS p99_seconds
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0 AND seconds <= 86400
GROUP BY ALL
