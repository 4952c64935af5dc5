WITH calendar AS (
    SELECT clinic_id, DATE '2025-02-01' + unnest(range(181))::INTEGER AS sale_date
    FROM (SELECT DISTINCT clinic_id FROM current_sales)
),
counts AS (
    SELECT clinic_id, sale_date, count(row_id) AS row_count
    FROM calendar LEFT JOIN current_sales USING (clinic_id, sale_date)
    GROUP BY ALL
),
baselines AS (
    SELECT *, avg(row_count) OVER (
        PARTITION BY clinic_id, dayofweek(sale_date) ORDER BY sale_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM counts
)
SELECT *, CASE
    WHEN row_count >= 10 AND row_count > 3 * baseline THEN 'spike'
    WHEN baseline >= 10 AND baseline > 3 * row_count THEN 'drop'
END AS kind
FROM baselines
WHERE sale_date >= DATE '2025-03-01' AND kind IS NOT NULL
