SELECT
    clinic_id,
    sale_date,
    exported_at,
    count(*) AS row_count,
    max(sale_time) AS last_time,
    coalesce(sum(money), 0)::DECIMAL(24, 2) AS amount_total
FROM current_sales
GROUP BY ALL
