SELECT row_id, clinic_id, sale_time, strftime(sale_date, '%d/%m/%Y') AS day_text, product, amount
FROM current_sales
WHERE sale_date BETWEEN DATE '2025-02-01' AND DATE '2025-04-15'
