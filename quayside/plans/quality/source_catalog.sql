WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('sale_rows', 'debt_rows', 'client_rows') AND data_type = 'VARCHAR'
)
SELECT
    table_name,
    column_name,
    ordinal,
    count(is_missing) AS row_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(DISTINCT cell) FILTER (NOT is_missing) AS distinct_count,
    min(cell) FILTER (NOT is_missing) AS min_value,
    max(cell) FILTER (NOT is_missing) AS max_value,
    max(length(cell)) FILTER (NOT is_missing) AS max_length
FROM declared LEFT JOIN text_cells USING (table_name, column_name)
GROUP BY ALL
