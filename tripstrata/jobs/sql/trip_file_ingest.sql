SELECT * FROM trip_files
