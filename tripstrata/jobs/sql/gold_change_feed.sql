WITH ${refreshed_days},
new AS (
    FROM (SELECT trip_date, COLUMNS(* EXCLUDE (trip_date, new_rows))::DOUBLE FROM refreshed)
    UNPIVOT INCLUDE NULLS (new_value FOR figure IN (COLUMNS(* EXCLUDE (trip_date))))
),
old AS (
    FROM (SELECT trip_date, COLUMNS(* EXCLUDE (trip_date))::DOUBLE FROM gold_days)
    UNPIVOT INCLUDE NULLS (old_value FOR figure IN (COLUMNS(* EXCLUDE (trip_date))))
)
SELECT trip_date, figure, if(old.figure IS NULL, 'insert', 'update') AS change_type,
    old_value, new_value
FROM new
LEFT JOIN old USING (trip_date, figure)
WHERE change_type = 'insert'
    OR (old_value IS DISTINCT FROM new_value AND (abs(old_value - new_value) <= 0.0001) IS NOT TRUE)
