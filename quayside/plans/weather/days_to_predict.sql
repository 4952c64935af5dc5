SELECT
    city,
    datetime,
    CASE WHEN "temp" IS NULL THEN 'fill' ELSE 'test' END AS kind,
    "temp" AS actual,
    (tempmin + tempmax) / 2 AS midpoint,
    tempmin,
    tempmax
FROM current_weather
WHERE datetime IS NOT NULL AND tempmin <= tempmax
QUALIFY count(*) OVER (PARTITION BY city, datetime) = 1 AND ("temp" IS NULL OR day(datetime) % 5 = 0)
