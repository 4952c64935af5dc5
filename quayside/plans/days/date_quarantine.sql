SELECT 'sales' AS dataset, row_id, typed.clinic_id, typed.dataehora AS raw_value, CASE
    WHEN landed.dataehora IS NULL THEN 'missing'
    WHEN regexp_full_match(typed.dataehora, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN 'impossible'
    ELSE 'bad_format'
END AS reason
FROM sale_rows AS typed JOIN all_sales AS landed USING (row_id)
WHERE sale_date IS NULL
UNION ALL
SELECT 'debts', row_id, typed.clinic_id, typed.data, CASE
    WHEN landed.data IS NULL THEN 'missing'
    WHEN regexp_full_match(typed.data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'impossible'
    ELSE 'bad_format'
END
FROM debt_rows AS typed JOIN all_debts AS landed USING (row_id)
WHERE due_date IS NULL
