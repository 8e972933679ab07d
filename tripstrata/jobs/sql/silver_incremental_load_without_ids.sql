WITH ${stored_positions},
raw AS (
    SELECT * FROM bronze_trips b
    WHERE id > (FROM silver_position) AND NOT EXISTS (FROM silver_trips WHERE bronze_id = b.id)
),
${parsed_trips}
SELECT * EXCLUDE (id, json_data), id AS bronze_id FROM parsed
