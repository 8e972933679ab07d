WITH ${refreshed_days}
SELECT * FROM refreshed ORDER BY trip_date LIMIT 10
