SELECT count(*) AS total_trips, sum(fare) AS total_fare, avg(fare) AS avg_fare FROM lake_silver
