WITH spans AS (
    SELECT clinic_id, exported_at, min(due_date) AS first_day, max(due_date) AS last_day
    FROM dated_debts
    GROUP BY ALL
)
SELECT row_id, clinic_id, exported_at, due_date, bill_code, amount
FROM dated_debts AS bill
WHERE NOT EXISTS (
    SELECT 1
    FROM spans
    WHERE spans.clinic_id = bill.clinic_id
        AND spans.exported_at > bill.exported_at
        AND bill.due_date BETWEEN spans.first_day AND spans.last_day
)
