SELECT city, semana, semana + 6 AS end_date, concat_ws('/', city, semana, end_date) AS request_path
FROM (SELECT city, DATE '2025-01-06' + 7 * unnest(range(30))::INTEGER AS semana FROM weather_cities)
