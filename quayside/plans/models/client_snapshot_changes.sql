WITH described AS (
    SELECT
        clinic_id,
        client_code,
        recency,
        last(client_name ORDER BY row_id) AS client_name,
        last(phone ORDER BY row_id) AS phone,
        last(email ORDER BY row_id) AS email,
        list_sort(list_distinct(list(pet_code))) AS pets
    FROM (SELECT *, dense_rank() OVER (PARTITION BY clinic_id ORDER BY exported_at DESC) AS recency FROM all_clients)
    WHERE client_code IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        clinic_id,
        client_code,
        CASE WHEN earlier.recency IS NULL THEN 'added' WHEN later.recency IS NULL THEN 'removed' ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN earlier.client_name IS DISTINCT FROM later.client_name END AS name_changed,
        CASE WHEN change = 'changed' THEN earlier.phone IS DISTINCT FROM later.phone END AS phone_changed,
        CASE WHEN change = 'changed' THEN earlier.email IS DISTINCT FROM later.email END AS email_changed,
        CASE WHEN change = 'changed' THEN earlier.pets <> later.pets END AS pets_changed
    FROM (SELECT * FROM described WHERE recency = 1) AS later
    FULL JOIN (SELECT * FROM described WHERE recency = 2) AS earlier USING (clinic_id, client_code)
)
SELECT *
FROM compared
WHERE change <> 'changed' OR name_changed OR phone_changed OR email_changed OR pets_changed
