WITH routed AS (
    SELECT *, CASE
        WHEN list_contains(split(file_name, '/'), '..') THEN NULL
        WHEN ends_with(file_name, 'clients_animals_full.csv') THEN 'clients_animals/' || file_name
        WHEN regexp_full_match(file_name, '(sales|debts)_(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\.csv')
            AND try_cast(file_name[7:16] AS DATE) IS NOT NULL
            THEN file_name[1:5] || '/date=' || file_name[7:16] || '/' || file_name
    END AS target
    FROM staged_files
)
SELECT
    file_id,
    clinic_id,
    CASE
        WHEN target IS NULL THEN CASE WHEN file_name[1:6] IN ('sales_', 'debts_') THEN 'refused' ELSE 'ignored' END
        WHEN recency = 1 THEN 'published'
        ELSE 'replaced'
    END AS outcome,
    target,
    CASE WHEN outcome = 'published' THEN strlen(content) END AS published_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY clinic_id, target ORDER BY modified_at DESC, file_id DESC) AS recency
    FROM routed
)
