WITH ${refreshed_days}
SELECT * EXCLUDE (new_rows) FROM refreshed
UNION ALL
SELECT * FROM gold_days ANTI JOIN refreshed USING (trip_date)
