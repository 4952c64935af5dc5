WITH absences AS (
    SELECT city, semana, min(datetime) AS first_absent
    FROM (
        SELECT city, semana, semana + unnest(range(7))::INTEGER AS datetime
        FROM (SELECT DISTINCT city, semana FROM weather_days)
    ) ANTI JOIN current_weather USING (city, semana, datetime)
    GROUP BY ALL
)
SELECT
    city,
    semana,
    count(*) AS row_count,
    count(*) - count(datetime) AS undated_rows,
    count(*) FILTER (datetime NOT BETWEEN semana AND semana + 6) AS outside_rows,
    count(DISTINCT datetime) FILTER (datetime BETWEEN semana AND semana + 6) AS days_present,
    row_count - undated_rows - outside_rows - days_present AS repeated_rows,
    first_absent,
    row_count = 7 AND days_present = 7 AS complete
FROM current_weather LEFT JOIN absences USING (city, semana)
GROUP BY city, semana, first_absent
