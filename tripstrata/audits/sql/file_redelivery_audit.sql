WITH held AS (
    SELECT file_name, struct_pack(*COLUMNS(* EXCLUDE (file_name, file_row))) AS trip,
        count(*) AS copies, (sum(count(*)) OVER (PARTITION BY file_name))::BIGINT AS file_rows
    FROM trip_files
    GROUP BY 1, 2
)
SELECT a.file_name AS file_a, b.file_name AS file_b, a.file_rows AS rows_a, b.file_rows AS rows_b,
    sum(least(a.copies, b.copies))::BIGINT AS shared_rows,
    shared_rows = rows_a AND shared_rows = rows_b AS is_identical
FROM held a
JOIN held b ON a.trip IS NOT DISTINCT FROM b.trip AND a.file_name < b.file_name
GROUP BY 1, 2, 3, 4
