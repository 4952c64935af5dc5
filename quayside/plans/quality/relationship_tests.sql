WITH orphans AS (
    SELECT 'client_code' AS test, clinic_id, client_code AS code, sale_date
    FROM current_sales ANTI JOIN current_clients USING (clinic_id, client_code)
    UNION ALL
    SELECT 'pet_code', clinic_id, pet_code, sale_date
    FROM current_sales ANTI JOIN current_clients USING (clinic_id, pet_code)
)
SELECT test, clinic_id, code, count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM orphans
WHERE code IS NOT NULL
GROUP BY ALL
