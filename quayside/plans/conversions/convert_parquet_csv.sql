SELECT
    nullif(city, '') AS city,
    semana,
    fetched_at,
    datetime,
    CASE WHEN NOT isnan(tempmin) THEN tempmin END AS tempmin,
    CASE WHEN NOT isnan("temp") THEN "temp" END AS "temp",
    CASE WHEN NOT isnan(tempmax) THEN tempmax END AS tempmax,
    CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
    CASE WHEN NOT isnan(precip) THEN precip END AS precip,
    nullif(description, '') AS description,
    nullif(icon, '') AS icon
FROM weather_days
