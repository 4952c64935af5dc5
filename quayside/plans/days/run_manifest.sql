WITH loaded AS (
    SELECT 'sales' AS dataset, clinic_id, exported_at, dataehora AS date_text, sale_date AS row_date FROM all_sales
    UNION ALL
    SELECT 'debts', clinic_id, exported_at, data, due_date FROM all_debts
)
SELECT
    dataset,
    clinic_id,
    exported_at,
    count(*) AS rows_in,
    count(*) - count(date_text) AS rows_undated,
    count(date_text) - count(row_date) AS rows_invalid,
    count(row_date) FILTER (exported_at = newest) AS rows_published,
    count(row_date) FILTER (exported_at < newest) AS rows_replaced,
    count(DISTINCT row_date) AS day_count,
    CASE WHEN day_count = 0 THEN 'refused' WHEN rows_published = 0 THEN 'replaced' ELSE 'published' END AS status
FROM (SELECT *, max(exported_at) OVER (PARTITION BY dataset, clinic_id, row_date) AS newest FROM loaded)
GROUP BY dataset, clinic_id, exported_at
