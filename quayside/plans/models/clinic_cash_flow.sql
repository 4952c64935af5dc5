WITH entries AS (
    SELECT clinic_id, sale_date AS flow_date, money AS sold, NULL AS owed
    FROM current_sales
    WHERE status IS DISTINCT FROM 'Cancelado'
    UNION ALL
    SELECT clinic_id, due_date, NULL, money FROM current_debts
),
flows AS (
    SELECT
        clinic_id,
        flow_date,
        coalesce(sum(sold), 0)::DECIMAL(24, 2) AS inflow,
        coalesce(sum(owed), 0)::DECIMAL(24, 2) AS outflow
    FROM entries
    GROUP BY ALL
)
SELECT *, (sum(inflow - outflow) OVER (PARTITION BY clinic_id ORDER BY flow_date))::DECIMAL(24, 2) AS balance
FROM flows
