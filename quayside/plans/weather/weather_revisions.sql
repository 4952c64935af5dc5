WITH refetched AS (
    SELECT city, semana, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
        count(DISTINCT fetched_at) AS fetch_count
    FROM weather_days
    GROUP BY ALL
    HAVING fetch_count > 1
),
readings AS (
    SELECT city, semana, datetime, fetch_count,
        avg("temp") FILTER (fetched_at = first_fetch) AS earliest,
        avg("temp") FILTER (fetched_at = last_fetch) AS latest
    FROM all_weather JOIN refetched USING (city, semana)
    GROUP BY ALL
)
SELECT city, semana, datetime, round(earliest, 6) AS first_temp, round(latest, 6) AS last_temp,
    round(latest - earliest, 6) AS revision, fetch_count
FROM readings
WHERE datetime IS NOT NULL AND earliest IS NOT NULL AND latest IS NOT NULL
