SELECT
    clinic_id,
    sale_code,
    line_code,
    count(*) AS row_count,
    count(DISTINCT (dataehora, amount, status)) AS version_count,
    count(DISTINCT sale_date) AS day_count,
    count(DISTINCT exported_at) AS export_count,
    CASE WHEN version_count = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM current_sales
WHERE sale_code IS NOT NULL AND line_code IS NOT NULL
GROUP BY clinic_id, sale_code, line_code
HAVING count(*) > 1
