WITH entries AS (
    SELECT true AS is_sale, clinic_id, sale_date AS entry_date, sale_code, money FROM current_sales
    UNION ALL
    SELECT false, clinic_id, due_date, NULL, money FROM current_debts
)
SELECT
    clinic_id,
    date_trunc('month', entry_date)::DATE AS month_start,
    count(*) FILTER (is_sale) AS line_count,
    count(DISTINCT sale_code) AS sale_count,
    coalesce(sum(money) FILTER (is_sale), 0)::DECIMAL(24, 2) AS sales_amount,
    count(*) FILTER (NOT is_sale) AS bill_count,
    coalesce(sum(money) FILTER (NOT is_sale), 0)::DECIMAL(24, 2) AS bills_amount
FROM entries
GROUP BY ALL
