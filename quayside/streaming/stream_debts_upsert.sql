SELECT
    clinic_id, bill_code, row_id, exported_at, due_date,
    first_value(due_date) OVER (PARTITION BY clinic_id, bill_code ORDER BY exported_at, row_id) AS first_due_date,
    money AS amount, paid_date
FROM dated_debts
WHERE bill_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clinic_id, bill_code ORDER BY exported_at DESC, row_id DESC) = 1
