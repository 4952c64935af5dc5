WITH lists AS (
    SELECT *, row_number() OVER in_order AS list_no, lead(exported_at) OVER in_order AS next_list
    FROM (SELECT DISTINCT clinic_id, exported_at FROM client_rows)
    WINDOW in_order AS (PARTITION BY clinic_id ORDER BY exported_at)
),
sightings AS (
    SELECT *
    FROM all_clients JOIN lists USING (clinic_id, exported_at)
    WHERE client_code IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY clinic_id, exported_at, client_code)
),
stretches AS (
    SELECT *, list_no - row_number() OVER (
        PARTITION BY clinic_id, client_code, client_name, phone, email ORDER BY list_no
    ) AS stretch
    FROM sightings
)
SELECT
    clinic_id,
    client_code,
    min(exported_at) AS valid_from,
    last(next_list ORDER BY list_no) AS valid_to,
    valid_to IS NULL AS is_current,
    client_name,
    phone,
    email
FROM stretches
GROUP BY clinic_id, client_code, client_name, phone, email, stretch
