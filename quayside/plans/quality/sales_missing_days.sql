WITH calendar AS (
    SELECT clinic_id, DATE '2025-02-01' + unnest(range(181))::INTEGER AS sale_date
    FROM (SELECT DISTINCT clinic_id FROM sale_rows)
),
empty_days AS (
    SELECT *, sale_date - (row_number() OVER (PARTITION BY clinic_id ORDER BY sale_date))::INTEGER AS gap
    FROM calendar ANTI JOIN dated_sales USING (clinic_id, sale_date)
)
SELECT clinic_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INTEGER AS gap_days
FROM empty_days
GROUP BY clinic_id, gap
HAVING count(*) >= 4
