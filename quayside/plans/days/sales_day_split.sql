SELECT clinic_id, exported_at, sale_date, count(*) AS row_count, min(sale_time) AS first_time, max(sale_time) AS last_time
FROM dated_sales
GROUP BY ALL
