SELECT
    clinic_id,
    CASE
        WHEN overdue > 90 THEN 'over_90'
        WHEN overdue > 60 THEN '61_90'
        WHEN overdue > 30 THEN '31_60'
        WHEN overdue > 0 THEN '1_30'
        ELSE 'not_due'
    END AS bucket,
    count(*) AS bill_count,
    coalesce(sum(money), 0)::DECIMAL(24, 2) AS amount_total,
    min(due_date) AS oldest_due
FROM (SELECT *, DATE '2025-08-01' - due_date AS overdue FROM current_debts)
WHERE paid_date IS NULL OR paid_date > DATE '2025-08-01'
GROUP BY ALL
