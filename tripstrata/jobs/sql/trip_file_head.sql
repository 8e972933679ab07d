SELECT file_name, file_row,
    (row_number() OVER (PARTITION BY file_name ORDER BY file_row))::INTEGER AS send_order,
    * EXCLUDE (file_name, file_row)
FROM trip_files
QUALIFY send_order <= 1000
