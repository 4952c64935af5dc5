SELECT
    clinic_id,
    exported_at,
    range_start,
    range_end,
    strftime(range_start, '%d/%m/%Y') || '-' || strftime(range_end, '%d/%m/%Y') AS range_text,
    count(*) FILTER (sale_date < range_start) AS rows_before,
    count(*) FILTER (sale_date BETWEEN range_start AND range_end) AS rows_inside,
    count(*) FILTER (sale_date > range_end) AS rows_after
FROM (
    SELECT *, (date_trunc('month', exported_at) - INTERVAL 1 MONTH)::DATE AS range_start, exported_at::DATE AS range_end
    FROM all_sales
)
GROUP BY ALL
