SELECT
    clinic_id, sale_code, line_code, row_id, exported_at,
    min(exported_at) OVER (PARTITION BY clinic_id, sale_code, line_code) AS first_exported_at,
    sale_time, money AS amount, status
FROM dated_sales
WHERE sale_code IS NOT NULL AND line_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clinic_id, sale_code, line_code ORDER BY exported_at DESC, row_id DESC) = 1
