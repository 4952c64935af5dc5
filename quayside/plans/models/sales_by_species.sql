WITH animals AS (
    SELECT clinic_id, pet_code, species
    FROM current_clients
    QUALIFY row_id = max(row_id) OVER (PARTITION BY clinic_id, pet_code)
)
SELECT
    clinic_id,
    date_trunc('month', sale_date)::DATE AS month_start,
    coalesce(species, 'unknown') AS species,
    count(*) AS line_count,
    count(DISTINCT pet_code) AS pet_count,
    coalesce(sum(money), 0)::DECIMAL(24, 2) AS amount_total
FROM current_sales LEFT JOIN animals USING (clinic_id, pet_code)
GROUP BY ALL
