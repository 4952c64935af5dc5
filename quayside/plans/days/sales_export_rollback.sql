WITH published AS (
    SELECT clinic_id, sale_date, count(*) AS rows_before, strftime(max(exported_at), '%Y-%m') = '2025-06' AS withdrawn
    FROM current_sales
    GROUP BY clinic_id, sale_date
), remaining AS (
    SELECT clinic_id, sale_date, exported_at, count(*) AS rows_after, sum(money) AS amount_total
    FROM dated_sales
    WHERE strftime(exported_at, '%Y-%m') <> '2025-06'
    GROUP BY clinic_id, sale_date, exported_at
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY clinic_id, sale_date)
)
SELECT clinic_id, sale_date,
    CASE WHEN NOT withdrawn THEN 'kept' WHEN rows_after > 0 THEN 'restored' ELSE 'removed' END AS outcome,
    rows_before, coalesce(rows_after, 0) AS rows_after, exported_at,
    CAST(coalesce(amount_total, 0) AS DECIMAL(24, 2)) AS amount_total
FROM published LEFT JOIN remaining USING (clinic_id, sale_date)
