WITH skies AS (
    SELECT city, datetime AS sale_date, min(icon) AS icon
    FROM (SELECT * FROM all_weather QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, datetime))
    GROUP BY ALL
)
SELECT
    clinic_id,
    coalesce(icon, 'unknown') AS icon,
    count(DISTINCT sale_date) AS day_count,
    count(*) AS line_count,
    coalesce(sum(money), 0)::DECIMAL(24, 2) AS amount_total
FROM current_sales LEFT JOIN clinics USING (clinic_id) LEFT JOIN skies USING (city, sale_date)
GROUP BY ALL
