WITH pairs AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY clinic_id, sale_date ORDER BY exported_at) AS replaced_at
    FROM (SELECT DISTINCT clinic_id, sale_date, exported_at FROM dated_sales)
    QUALIFY replaced_at IS NOT NULL
),
balances AS (
    SELECT
        clinic_id, sale_date, pairs.exported_at, replaced_at, dataehora, sale_code, line_code, amount, status, money,
        sum(CASE WHEN line.exported_at = replaced_at THEN -1 ELSE 1 END)::BIGINT AS gained
    FROM pairs JOIN dated_sales AS line USING (clinic_id, sale_date)
    WHERE line.exported_at IN (pairs.exported_at, replaced_at)
    GROUP BY ALL
)
SELECT
    clinic_id, sale_date, exported_at, replaced_at,
    sum(greatest(gained, 0))::BIGINT AS rows_added,
    sum(greatest(-gained, 0))::BIGINT AS rows_removed,
    coalesce(sum(gained * money), 0)::DECIMAL(24, 2) AS amount_change
FROM balances
WHERE gained <> 0
GROUP BY ALL
