SELECT
    table_name,
    column_name,
    CASE WHEN cell IS NULL THEN '(null)' WHEN cell = '' THEN '(empty)' ELSE cell END AS marker,
    count(*) AS row_count,
    count(DISTINCT clinic_id) AS clinic_count
FROM text_cells
WHERE is_missing
GROUP BY ALL
