WITH loads AS (
    SELECT clinic_id, 'sales' AS dataset, exported_at FROM clinics LEFT JOIN sale_rows USING (clinic_id)
    UNION ALL
    SELECT clinic_id, 'debts', exported_at FROM clinics LEFT JOIN debt_rows USING (clinic_id)
    UNION ALL
    SELECT clinic_id, 'clients', exported_at FROM clinics LEFT JOIN client_rows USING (clinic_id)
)
SELECT
    clinic_id,
    dataset,
    max(exported_at) AS max_loaded_at,
    floor((epoch_us(TIMESTAMP '2025-08-01') - epoch_us(max_loaded_at)) / 1000000)::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 7 * 86400 THEN 'pass' WHEN age_seconds <= 30 * 86400 THEN 'warn' ELSE 'error' END AS status
FROM loads
GROUP BY clinic_id, dataset
