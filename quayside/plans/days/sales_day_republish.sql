SELECT row_id, clinic_id, exported_at, sale_date, dataehora, sale_code, line_code, amount
FROM current_sales
