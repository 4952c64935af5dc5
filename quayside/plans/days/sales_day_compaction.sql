WITH appended AS (
    SELECT sale_date, count(*) AS rows_before FROM dated_sales GROUP BY ALL
)
SELECT
    sale_date,
    rows_before,
    count(*) AS rows_after,
    count(DISTINCT clinic_id) AS clinic_count,
    coalesce(sum(money), 0)::DECIMAL(24, 2) AS amount_total,
    -- Exact for a day that fits one file; a larger day may end with fewer.
    ceil(count(*) / 2000000)::BIGINT AS files_after
FROM current_sales JOIN appended USING (sale_date)
GROUP BY ALL
