count(*) AS total_trips,
sum(total_amount) AS total_revenue,
avg(fare_amount) AS average_fare,
avg(trip_distance) AS average_trip_distance,
avg(tip_amount) AS average_tip,
sum(passenger_count) AS total_passengers
