SELECT
    city,
    semana,
    semana + 6 AS end_date,
    CASE WHEN count(fetched_at) = 0 THEN 'never_landed' ELSE 'forecast_only' END AS reason,
    max(fetched_at) AS last_fetched_at
FROM (SELECT city, DATE '2025-01-06' + 7 * unnest(range(30))::INTEGER AS semana FROM weather_cities)
LEFT JOIN weather_days USING (city, semana)
GROUP BY city, semana
HAVING count(*) FILTER (fetched_at >= semana + 7) = 0
