SELECT
    city,
    datetime,
    date_trunc('week', datetime)::DATE AS week_start,
    fetched_at,
    count(*) AS row_count,
    min(tempmin) AS tempmin,
    round(avg("temp"), 6) AS "temp",
    max(tempmax) AS tempmax,
    min(icon) AS icon
FROM (SELECT * FROM all_weather QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, datetime))
WHERE datetime IS NOT NULL
GROUP BY ALL
