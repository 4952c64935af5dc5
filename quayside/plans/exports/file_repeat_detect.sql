SELECT
    file_id,
    first_value(file_id) OVER in_order AS first_file_id,
    row_number() OVER in_order > 1 AS is_repeat,
    count(*) OVER (PARTITION BY clinic_id, content) AS copies
FROM export_files
WINDOW in_order AS (PARTITION BY clinic_id, content ORDER BY exported_at, file_id)
