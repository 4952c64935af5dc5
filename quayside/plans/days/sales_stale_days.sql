WITH published AS (
    SELECT clinic_id, sale_date, exported_at AS published_from, count(*) AS row_count FROM current_sales GROUP BY ALL
)
SELECT clinic_id, sale_date, published_from, row_count, min(exported_at) AS first_dropped_at
FROM published JOIN (SELECT DISTINCT clinic_id, exported_at FROM sale_rows) USING (clinic_id)
WHERE exported_at > published_from
    AND sale_date BETWEEN (date_trunc('month', exported_at) - INTERVAL 1 MONTH)::DATE AND exported_at::DATE
GROUP BY ALL
