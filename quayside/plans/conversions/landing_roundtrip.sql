SELECT row_id, dataehora, client_code, product, amount, note FROM all_sales
