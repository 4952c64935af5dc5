WITH results (test, tested_rows, failures) AS (
    SELECT 'not_null_datetime', count(*), count(*) - count(datetime) FROM current_weather
    UNION ALL
    SELECT 'not_null_temp', count(*), count(*) - count("temp") FROM current_weather
    UNION ALL
    SELECT 'unique_city_datetime', count(*), count(DISTINCT (city, datetime)) FILTER (copies > 1)
    FROM (SELECT *, count(datetime) OVER (PARTITION BY city, datetime) AS copies FROM current_weather)
    UNION ALL
    SELECT 'accepted_icon', count(*),
        count(*) FILTER (icon NOT IN ('clear-day', 'partly-cloudy-day', 'cloudy', 'rain', 'snow', 'fog', 'wind'))
    FROM current_weather
),
verdicts AS (
    SELECT 'strict' AS policy, *, failures > 0 AS failed FROM results
    UNION ALL
    SELECT 'tolerant', *, failures * 20 > tested_rows FROM results
)
SELECT *, CASE WHEN gate_open THEN (SELECT count(*) FROM week_summaries) ELSE 0 END AS built_rows
FROM (SELECT *, NOT bool_or(failed) OVER (PARTITION BY policy) AS gate_open FROM verdicts)
