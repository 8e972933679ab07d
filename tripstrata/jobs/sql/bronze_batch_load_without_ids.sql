WITH ${stored_positions}, ${ride_records}, ${unloaded_rides}
SELECT * FROM appended
