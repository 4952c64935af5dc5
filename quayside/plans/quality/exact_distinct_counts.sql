SELECT
    table_name,
    column_name,
    date_trunc('month', exported_at)::DATE AS load_month,
    count(*) FILTER (NOT is_missing) AS filled_count,
    count(DISTINCT cell) FILTER (NOT is_missing) AS distinct_count
FROM text_cells
GROUP BY ALL
