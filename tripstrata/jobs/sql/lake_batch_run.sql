WITH ${parsed_fares}
SELECT 1 AS run_id, count(*) AS total_trips, sum(fare) AS total_fare, avg(fare) AS avg_fare
FROM fares
WHERE kafka_timestamp < '2024-04-01'
UNION ALL
SELECT 2, count(*), sum(fare), avg(fare) FROM fares
