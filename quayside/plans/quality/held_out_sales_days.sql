WITH trained AS (
    SELECT clinic_id, count(*) / 153 AS baseline
    FROM current_sales
    WHERE sale_date BETWEEN DATE '2025-02-01' AND DATE '2025-07-03'
    GROUP BY ALL
)
SELECT clinic_id, sale_date, count(row_id) AS actual, baseline
FROM (SELECT *, DATE '2025-07-04' + unnest(range(28))::INTEGER AS sale_date FROM trained)
JOIN (SELECT clinic_id, max(exported_at)::DATE AS last_export FROM sale_rows GROUP BY ALL) USING (clinic_id)
LEFT JOIN current_sales USING (clinic_id, sale_date)
WHERE sale_date < last_export
GROUP BY ALL
