WITH changes AS (
    SELECT city, semana, CASE
        WHEN bool_and(fetched_at < TIMESTAMP '2025-05-01') THEN 'kept'
        WHEN bool_and(fetched_at >= TIMESTAMP '2025-05-01') THEN 'inserted'
        ELSE 'updated'
    END AS change
    FROM weather_days
    GROUP BY city, semana
)
SELECT * EXCLUDE (fetched_at)
FROM week_summaries JOIN changes USING (city, semana)
