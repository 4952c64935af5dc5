SELECT clinic_id, exported_at, due_date, count(*) AS row_count, coalesce(sum(money), 0)::DECIMAL(24, 2) AS amount_total
FROM dated_debts
GROUP BY ALL
