WITH results (table_name, test, column_name, tested_rows, failures) AS (
    SELECT 'sale_rows', 'not_null', 'sale_code', count(*), count(*) - count(sale_code) FROM current_sales
    UNION ALL
    SELECT 'sale_rows', 'not_null', 'line_code', count(*), count(*) - count(line_code) FROM current_sales
    UNION ALL
    SELECT 'sale_rows', 'not_null', 'amount', count(*), count(*) - count(amount) FROM current_sales
    UNION ALL
    SELECT 'sale_rows', 'accepted_values', 'status', count(*),
        count(*) FILTER (status NOT IN ('Pago', 'Em aberto', 'Cancelado'))
    FROM current_sales
    UNION ALL
    SELECT 'debt_rows', 'not_null', 'bill_code', count(*), count(*) - count(bill_code) FROM current_debts
    UNION ALL
    SELECT 'debt_rows', 'unique', 'bill_code', count(*), count(DISTINCT (clinic_id, bill_code)) FILTER (copies > 1)
    FROM (SELECT *, count(bill_code) OVER (PARTITION BY clinic_id, bill_code) AS copies FROM current_debts)
    UNION ALL
    SELECT 'client_rows', 'not_null', 'client_code', count(*), count(*) - count(client_code) FROM current_clients
    UNION ALL
    SELECT 'client_rows', 'unique', 'pet_code', count(*), count(DISTINCT (clinic_id, pet_code)) FILTER (copies > 1)
    FROM (SELECT *, count(pet_code) OVER (PARTITION BY clinic_id, pet_code) AS copies FROM current_clients)
    UNION ALL
    SELECT 'client_rows', 'accepted_values', 'species', count(*),
        count(*) FILTER (species NOT IN ('Canina', 'Felina', 'Equina', 'Ave', 'Roedor', 'Réptil'))
    FROM current_clients
)
SELECT *, failures = 0 AS passed
FROM results
