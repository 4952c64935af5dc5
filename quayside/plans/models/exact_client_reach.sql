SELECT
    as_of_date,
    count(client_code) AS line_count,
    count(DISTINCT (clinic_id, client_code)) FILTER (client_code IS NOT NULL) AS client_count
FROM (SELECT DATE '2025-03-02' + unnest(range(152))::INTEGER AS as_of_date)
LEFT JOIN current_sales ON sale_date BETWEEN as_of_date - 29 AND as_of_date
GROUP BY ALL
