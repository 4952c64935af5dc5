SELECT
    clinic_id,
    date_trunc('week', exported_at)::DATE AS week_start,
    count(*) AS row_count,
    count(*) - count(dataehora) AS undated_count,
    count(dataehora) - count(sale_time) AS bad_time_count,
    count(amount) - count(money) AS bad_amount_count,
    max(exported_at) AS last_exported_at,
    (undated_count + bad_time_count) * 50 > row_count AS alert
FROM all_sales
GROUP BY clinic_id, week_start
