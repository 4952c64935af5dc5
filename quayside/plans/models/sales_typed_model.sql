SELECT
    row_id, clinic_id, sale_time, sale_code, client_code, product, status,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]{1,9}') THEN try_cast(quantity AS INTEGER) END AS quantity,
    money AS amount,
    current_sales.amount IS NOT NULL AND money IS NULL AS amount_unreadable
FROM current_sales
